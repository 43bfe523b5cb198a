"""Cluster failed jobs by the text of their status reasons.

The number of causes is not known in advance, so clusters are the connected components of a similarity graph, in which
two messages are linked if they share most of their tokens.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    format_string,
    greatest,
    lit,
    lower,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from scenebook.functions.columns import with_columns_once
from scenebook.operators import graphs, runs
from scenebook.operators.skew import salted_lookup_join
from scenebook.session import materialize

FORMS_PER_BLOCK = 1000


def _with_reason_tokens(failures: DataFrame) -> DataFrame:
    """Add the distinct tokens of the full masked reason (`words`), their hash (`wording`) and a readable `label`.

    Reasons with no tokens fall back to the exit code.
    """
    all_tokens = regexp_extract_all(
        lower(runs.normalize_and_mask(col("status_reason"))), lit(r"\p{L}+"), 0
    )
    tokenized = with_columns_once(
        failures, _words=sort_array(array_distinct(all_tokens))
    )
    is_empty = array_size("_words") == 0
    fallback_label = format_string("(no reason, exit code %s)", "exit_code")
    first_line = regexp_extract("status_reason", r"\S[^\n]*", 0)
    tokens = when(is_empty, array(fallback_label)).otherwise(col("_words"))
    label = when(is_empty, fallback_label).otherwise(
        lower(runs.normalize_and_mask(first_line))
    )
    message_hash = md5(array_join(tokens, " "))
    return tokenized.withColumns(
        {"words": tokens, "wording": message_hash, "label": label}
    ).drop("_words")


def link_similar_messages(messages: DataFrame, min_similarity: float) -> DataFrame:
    """Return edges (a, b) that connect exactly the same messages as an all-pairs Jaccard comparison would.

    Most messages differ only in tokens unique to them, such as a file name. Messages with the same token count and
    shared tokens have the same template (`form`). They are all equally similar to any other message, so only
    templates are compared.
    """
    tokens = materialize(
        messages.select(
            "wording", array_size("words").alias("size"), explode("words").alias("word")
        )
    )
    shared_tokens = salted_lookup_join(
        tokens,
        tokens.groupBy("word").count().filter("count > 1"),
        ["word"],
        "wording",
        "inner",
    )
    rarest_first = sort_array(collect_list(struct("count", "word")))["word"].alias(
        "shared"
    )
    message_templates = shared_tokens.groupBy("wording", "size").agg(rarest_first)
    message_templates = materialize(
        message_templates.withColumn("form", md5(concat_ws(" ", "size", "shared")))
    )
    templates = materialize(message_templates.groupBy("form", "size", "shared").count())

    edges = materialize(_link_similar_templates(templates, min_similarity))
    members_match = (
        array_size("shared") / (2 * col("size") - array_size("shared"))
        >= min_similarity
    )
    linked = (
        templates.filter(members_match)
        .select("form")
        .union(edges.select(explode(array("a", "b"))))
        .distinct()
    )
    members = salted_lookup_join(
        message_templates, linked, ["form"], "wording", "left_semi"
    )
    return edges.union(members.select("form", "wording"))


def _link_similar_templates(templates: DataFrame, min_similarity: float) -> DataFrame:
    """Return edges (a, b) between similar templates, using prefix filtering to find candidate pairs.

    Similar templates must share one of their rarest tokens. The self-join on a frequent token is split into blocks.
    """
    min_overlap = floor(col("size") * min_similarity - 1e-9) + 1
    prefix = F.slice(
        "shared",
        1,
        greatest(array_size("shared") - min_overlap + 1, lit(0)).cast("int"),
    )
    prefix_index = templates.select("form", explode(prefix).alias("word"))
    block_counts = prefix_index.groupBy("word").agg(
        ceil(count("*") / FORMS_PER_BLOCK).alias("blocks")
    )
    replicated = salted_lookup_join(
        prefix_index, block_counts, ["word"], "form"
    ).select(
        "form",
        "word",
        pmod(xxhash64("form"), "blocks"),
        explode(sequence(lit(0), col("blocks") - 1)),
    )
    candidates = replicated.toDF("a", "word", "row", "column").join(
        replicated.toDF("b", "word", "column", "row"), ["word", "row", "column"]
    )
    pairs = materialize(candidates.filter("a < b").select("a", "b").distinct())
    for side, other_side in ("ab", "ba"):
        pairs = salted_lookup_join(
            pairs,
            templates.select("form", struct("size", "shared")).toDF(side, f"of_{side}"),
            [side],
            other_side,
        )
    overlap = array_size(array_intersect("of_a.shared", "of_b.shared"))
    return pairs.filter(
        overlap / (col("of_a.size") + col("of_b.size") - overlap) >= min_similarity
    ).select("a", "b")


def cluster_failures(failures: DataFrame, min_similarity: float) -> DataFrame:
    """Assign each failed job its cluster's `cause_id`, most common reason (`cause`) and size."""
    tokenized = _with_reason_tokens(
        materialize(failures.select("job_id", "state", "exit_code", "status_reason"))
    )
    messages = materialize(
        tokenized.groupBy("wording", "words").agg(
            count("*").alias("jobs"), F.min("label").alias("label")
        )
    )
    components = graphs.connected_components(
        link_similar_messages(messages, min_similarity)
    ).toDF("wording", "component")
    members = messages.join(components, "wording", "left").withColumn(
        "component", coalesce("component", "wording")
    )
    most_common = F.max(struct("jobs", "label", "wording"))
    causes = members.groupBy("component").agg(
        most_common["wording"].alias("cause_id"),
        most_common["label"].alias("cause"),
        F.sum("jobs").alias("cause_jobs"),
        count("*").alias("cause_wordings"),
    )
    cause_lookup = salted_lookup_join(
        members.select("wording", "component"), causes, ["component"], "wording"
    ).drop("component")
    jobs = tokenized.select("job_id", "state", "exit_code", "wording")
    return salted_lookup_join(jobs, cause_lookup, ["wording"], spread_by="job_id").drop(
        "wording"
    )
