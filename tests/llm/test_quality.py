import re
from collections import Counter
from random import Random

from pyspark.sql.functions import avg, col, concat, lit, unhex

from scenebook.llm import quality, queries
from tests.llm import corpus
from tests.support import physical_plan, rows, values

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counts(text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def cleaned(text):
    """Filter the text line by line and return the cleaned text and whether the document passes the quality checks."""

    def count_non_whitespace(line):
        return len(re.findall(r"[^\x20\x09-\x0D]", line))

    def fails_line_rules(line):
        def matches(pattern):
            return re.search(pattern, line, re.ASCII)

        n_noise_chars = len(re.findall("[#*$%&|<>]", line)) + 2 * len(
            re.findall("[!?]{2}", line)
        )
        badly_punctuated = count_non_whitespace(line) and (
            not matches(quality.SENTENCE_END_PATTERN)
            or n_noise_chars > 0.2 * count_non_whitespace(line)
        )
        is_notice = matches(quality.NOTICE_PATTERN) and len(line.split()) <= 40
        return (
            badly_punctuated
            or matches(quality.MENU_PATTERN)
            or matches(quality.LINK_LABEL_PATTERN)
            or is_notice
        )

    clean_text = "\n".join(
        line for line in text.split("\n") if not fails_line_rules(line)
    )
    return clean_text, not counts(text)[-1] and 10 * count_non_whitespace(
        clean_text
    ) >= 7 * count_non_whitespace(text)


def test_line_and_document_filters_match_python_reference(spark):
    rng = Random(2)
    edge_case_lines = [
        "",
        "Home | News | About.",
        "Read more.",
        "no end",
        "$$ win!!",
        "We use cookies.",
        "見出し。",
        "A list:",
    ]
    lines = [
        *edge_case_lines,
        f"{corpus.prose(0, 40)} Terms of use.",
        *(corpus.prose(n, n) for n in range(1, 12)),
    ]
    texts = ["\n".join(rng.sample(lines, rng.randrange(8))) for _ in range(400)]
    actual = values(
        quality.assess_quality(corpus.frame(spark, enumerate(texts))),
        "doc_id",
        "clean_text",
        "kept",
    )
    assert actual == [(doc_id, *cleaned(text)) for doc_id, text in enumerate(texts)]


def test_counts_match_python_reference(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices(["a ", "A ", "é#", " ", "\n", "\r\n", "<b>\n"], k=n))
        for n in range(150)
    ]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        "x " * 6,
        corpus.prose(2, 800_000),
        corpus.prose(3) * 2,
    ]
    texts += [
        f"a b c d e {corpus.prose(4, n_filler_words)} a b c d e"
        for n_filler_words in (39, 40)
    ]
    docs_df = corpus.frame(spark, [(None, text) for text in texts + texts[-2:]])
    result_rows = rows(
        quality.assess_quality(
            corpus.with_conflicting_columns(docs_df, "KEPT", "n_words")
        )
    )
    assert Counter(row["text"] for row in result_rows) == Counter(texts + texts[-2:])
    for row in result_rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts(row["text"] or "")
        assert not (row["base_failed"] and row["kept"])
    corpus.assert_columns_preserved(result_rows[0])
    assert "KEPT" not in result_rows[0]


def test_drops_failing_lines_and_rejects_documents_over_removal_threshold(spark):
    body = (
        f"{corpus.prose(1)}\n\nShe said: “Yes.”\nIt costs $5 & is 3 / 4 full.\n日本語。"
    )
    failures_by_line = {
        "A heading without an end": (1, 0, 0),
        "BUY!! NOW!! CHEAP!!": (1, 0, 0),
        "win### big$$$ today.": (1, 0, 0),
        "Home. | World news | About us": (0, 1, 0),
        "Read more...": (0, 1, 0),
        "This site uses cookies to serve you.": (0, 0, 1),
    }
    docs = [
        (doc_id, f"{line}\n{body}") for doc_id, line in enumerate(failures_by_line)
    ] + [(9, "\n".join([body, *failures_by_line] + [*failures_by_line]))]
    rows_by_id = {
        row["doc_id"]: row
        for row in rows(
            quality.assess_quality(
                corpus.frame(spark, docs), quality.QualityRules(10, 50)
            )
        )
    }
    for doc_id, failures in enumerate(failures_by_line.values()):
        assert (
            tuple(
                rows_by_id[doc_id][f"n_{rule}_lines"]
                for rule in ("punctuation", "navigation", "boilerplate")
            )
            == failures
        )
        assert (rows_by_id[doc_id]["clean_text"], rows_by_id[doc_id]["kept"]) == (
            body,
            True,
        )
    assert (
        rows_by_id[9]["clean_text"],
        rows_by_id[9]["base_failed"],
        rows_by_id[9]["kept"],
    ) == (body, False, False)


def test_keeps_long_paragraph_with_boilerplate_phrase_and_invalid_utf8(spark):
    paragraph = lit(f"{corpus.prose(1)} It has a privacy policy.")
    docs_df = spark.range(1).select(
        concat(unhex(lit("FF20")).cast("string"), paragraph).alias("text")
    )
    accepted_df = quality.assess_quality(docs_df).filter("kept")
    assert values(accepted_df, "n_words", "removed_chars") == [(66, 0)]
    assert physical_plan(accepted_df).count(") ArrowEvalPython") == 1


def test_quality_verdicts_match_sample_labels(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    labelled_df = queries.quality_verdicts(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
