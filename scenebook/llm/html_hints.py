"""Infer an HTML element's role from its tag and attributes. Names can be unreliable, so each hint records its basis."""

import re
from functools import lru_cache
from typing import NamedTuple

# Keywords found in element tags, classes, ids and role attributes, grouped by role. Earlier roles take precedence.
CONTENT_ROLE = "content"
ROLE_WORDS = {
    "comments": "comment comments commentlist reply replies respond responses discussion disqus feedback reviews",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog overlay disclaimer paywall notification",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar toc skip",
    "sidebar": "aside sidebar side complementary widget related recommended popular trending rail teaser",
    "extras": "share sharing social tags byline meta author bio",
    "form": "form search login signup subscribe newsletter",
    "footer": "footer foot contentinfo copyright legal colophon",
    "header": "header masthead banner topbar logo",
    CONTENT_ROLE: "article main content entry post story prose",
}
ROLE_BY_WORD = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}
ROLE_RANK = {role: rank for rank, role in enumerate(ROLE_WORDS)}

# Ambiguous role keywords that are just as likely to name the topic of a passage.
SUBJECT_WORDS = frozenset(
    "advertising author bio complementary consent copyright discussion feedback foot form legal meta navigation "
    "popular promotion rail recommended related responses reviews search share sharing side social".split()
)
# Words that only describe position or layout, and so do not change the meaning of the rest of a name.
LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box button buttons card col column container icons info inner item items left "
    "link links list module name outer page panel posts primary right secondary section site slot stories text title "
    "tools top unit wrap wrapper".split()
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names like "has-sidebar" and "tag-social" describe the element's context or topic, not the element itself.
MODIFIER_NAME_PATTERN = re.compile(r"(.*[-_])?(has|with|no|category|tag)[-_]")

# The basis of a hint. TAG and NAME are high confidence (`Hint.firm`). The rest are ambiguous: the element is also
# marked as content (MIXED), or the name looks like a topic, either in a class (SUBJECT) or in a passage's id (ANCHOR).
TAG = "tag"
NAME = "name"
MIXED = "mixed"
SUBJECT = "subject"
ANCHOR = "anchor"


class Hint(NamedTuple):
    role: str
    basis: str

    @property
    def firm(self) -> bool:
        return self.basis in (TAG, NAME)


@lru_cache(maxsize=4096)
def _classify_name(
    name: str, is_id: bool, on_passage: bool
) -> tuple[Hint, bool] | None:
    """Return the hint for a name and whether all its words are recognized, or None if it implies no role."""
    words = [word.lower() for word in NAME_TOKEN_PATTERN.findall(name)]
    role_keywords = [word for word in words if word in ROLE_BY_WORD]
    if not role_keywords or MODIFIER_NAME_PATTERN.match(name):
        return None
    all_known = all(word in ROLE_BY_WORD or word in LAYOUT_WORDS for word in words)
    is_subject = SUBJECT_WORDS.issuperset(role_keywords) and (
        not all_known or (is_id and on_passage and len(words) == 1)
    )
    basis = (ANCHOR if is_id else SUBJECT) if is_subject else NAME
    return (
        Hint(min(map(ROLE_BY_WORD.get, role_keywords), key=ROLE_RANK.get), basis),
        all_known,
    )


def classify_element(
    tag: str, attributes: dict[str, str | None]
) -> tuple[bool, Hint | None]:
    """Return whether an element is marked as content, and its strongest boilerplate hint, if any."""
    if tag in ("html", "body") or not (attributes or tag in ROLE_BY_WORD):
        return False, None
    tag_role = ROLE_BY_WORD.get(tag)
    on_passage = tag in ("section", "h2", "h3", "h4", "h5", "h6", "span")
    names = (
        (key, name)
        for key in ("class", "id", "role", "itemprop")
        for name in (attributes.get(key) or "").split()
    )
    name_hints = [
        result
        for key, name in names
        if (result := _classify_name(name, key == "id", on_passage))
    ]
    has_content_name = any(hint.role == CONTENT_ROLE for hint, _ in name_hints)

    hints = [Hint(tag_role, TAG)] if tag_role not in (None, CONTENT_ROLE) else []
    for hint, all_known in name_hints:
        if hint.role != CONTENT_ROLE:
            is_mixed = has_content_name or (tag_role == CONTENT_ROLE and not all_known)
            hints.append(Hint(hint.role, MIXED) if is_mixed else hint)
    best_hint = min(
        hints, key=lambda hint: (not hint.firm, ROLE_RANK[hint.role]), default=None
    )
    return (has_content_name or tag_role == CONTENT_ROLE) and not (
        best_hint and best_hint.firm
    ), best_hint
