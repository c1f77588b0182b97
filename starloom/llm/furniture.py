"""Distinguish page boilerplate from content using HTML attributes and text labels."""

from __future__ import annotations

import re
from collections.abc import Mapping

# Keywords in a class, id or role that identify ads, boilerplate in general, and article content.
_AD_KEYWORD_PATTERN = re.compile(r"ads?|adsbygoogle|adsense|advert\w*|sponsor(ed|s)?")
_BOILERPLATE_KEYWORD_PATTERN = re.compile(
    rf"{_AD_KEYWORD_PATTERN.pattern}|alert(dialog)?|aside|banners?|breadcrumbs?|byline|comments?(list)?"
    r"|complementary|consent|contentinfo|cookies?(bar)?|copyright|dialog|discussion|disqus"
    r"|foot(er)?|gdpr|header|legal|login|masthead|menu(bar|s)?|modal|nav(bar|igation)?|newsletter"
    r"|notices?|pager|pagination|popup|promo(s|tion)?|recommended|related|repl(y|ies)|respond"
    r"|responses|search|share|sharing|side(bar)?|signup|social|subscribe|teasers?"
    r"|(tool|top)bar|trending|widgets?"
)
_CONTENT_KEYWORD_PATTERN = re.compile(
    r"article|body|chapter|content|entry|part|story|text"
)

# Classes such as "has-sidebar" or "tag-cookies" describe content and do not indicate boilerplate.
_QUALIFIERS = frozenset("has no with without is tag category".split())

# Full-line labels for ads and for sections that follow an article, like comments and related links.
_AD_LABEL_PATTERN = re.compile(
    r"\W{0,3}(advert(isement|ising)?s?|sponsored( content| links?)?"
    r"|anzeige|werbung|publicité|publicidad)\W{0,3}",
    re.IGNORECASE,
)
_TRAILER_LABEL_PATTERN = re.compile(
    r"(\d+ )?((readers?'? |user )?comments|kommentare|commentaires|comentarios)( \(\d+\))?:?"
    r"|(\d+|one|no) (comments?|responses?|repl(y|ies)|thoughts?)( (on|to) [\"“].{1,200}[\"”])?"
    r"|(add|leave|post|write) a (comment|reply)"
    r"|related (articles|posts|stories)|you (may|might) also like:?",
    re.IGNORECASE,
)

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def is_hidden(attributes: Mapping[str, str]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))


def has_boilerplate_attributes(attributes: Mapping[str, str]) -> bool:
    label = attributes.get("aria-label", "")
    has_boilerplate_label = is_ad_label(label) or is_trailer_label(label)
    return has_boilerplate_label or _has_attribute_keyword(
        attributes, _BOILERPLATE_KEYWORD_PATTERN
    )


def has_ad_attributes(attributes: Mapping[str, str]) -> bool:
    return _has_attribute_keyword(attributes, _AD_KEYWORD_PATTERN)


def has_content_attributes(attributes: Mapping[str, str]) -> bool:
    return _has_attribute_keyword(attributes, _CONTENT_KEYWORD_PATTERN)


def is_ad_label(line: str) -> bool:
    return bool(_AD_LABEL_PATTERN.fullmatch(line))


def is_trailer_label(line: str) -> bool:
    return bool(_TRAILER_LABEL_PATTERN.fullmatch(line))


def _has_attribute_keyword(
    attributes: Mapping[str, str], keyword_pattern: re.Pattern
) -> bool:
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        tokens = [token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)]
        if _QUALIFIERS.isdisjoint(tokens) and any(
            map(keyword_pattern.fullmatch, tokens)
        ):
            return True
    return False
