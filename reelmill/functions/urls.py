"""Resolve links against their page's base URL, following RFC 3986 section 5.2."""

from reelmill.functions.expressions import let, quoted
from reelmill.functions.text import EMPTY_LIST

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*+:"
_AUTHORITY = r"//[^/?#]*+"
_ORIGIN = rf"(?:{_SCHEME})?+(?:{_AUTHORITY})?+"
_DOT_SEGMENT = rf"\A{_ORIGIN}(?:[^?#]*/)?\.\.?(?:[/?#]|\z)"


def resolve_url(base: str, link: str) -> str:
    """Resolve `link` against `base` to an absolute URL. Only dot segments are normalised."""
    origin = _extract_prefix(base, _ORIGIN)
    path = _extract_path(base)
    directory = f"IF({path} = '' AND contains({origin}, '//'), '/', {_extract_prefix(path, '(?s).*/')})"
    absolute_url = f"""concat(CASE
        WHEN startswith({link}, '//') THEN {_extract_prefix(base, _SCHEME)}
        WHEN startswith({link}, '/') THEN {origin}
        WHEN {_extract_prefix(link, _SCHEME)} != '' THEN ''
        ELSE concat({origin}, {directory}) END, {link})"""
    return f"""CASE
        WHEN {link} = '' OR startswith({link}, '#') THEN concat({_extract_prefix(base, '[^#]*')}, {link})
        WHEN startswith({link}, '?') THEN concat({_extract_prefix(base, '[^?#]*')}, {link})
        ELSE {let('address', absolute_url, _remove_dot_segments('address'))} END"""


def _extract_prefix(text: str, pattern: str) -> str:
    anchored = rf"\A{pattern}"
    return f"regexp_extract({text}, {quoted(anchored)}, 0)"


def _extract_path(url: str) -> str:
    pattern = rf"\A{_ORIGIN}([^?#]*)"
    return f"regexp_extract({url}, {quoted(pattern)}, 1)"


def _remove_dot_segments(url: str) -> str:
    """Resolve `.` and `..` segments in the URL path. Each segment includes its leading slash."""
    leading_dots = quoted(r"\A(?:\.\.?(?:/|\z))++")
    trailing_dots = quoted(r"/\.\.?\z")
    path = f"regexp_replace(regexp_replace({_extract_path(url)}, {leading_dots}, ''), {trailing_dots}, '$0/')"
    resolved_segments = f"""aggregate(
        regexp_extract_all({path}, '/[^/]*|[^/]+', 0),
        {EMPTY_LIST},
        (kept, segment) -> CASE segment
            WHEN '/.' THEN kept
            WHEN '/..' THEN slice(kept, 1, greatest(size(kept) - 1, 0))
            ELSE concat(kept, array(segment)) END)"""
    normalised_url = f"concat({_extract_prefix(url, _ORIGIN)}, array_join({resolved_segments}, ''), regexp_extract({url}, '(?s)[?#].*', 0))"
    return f"IF({url} RLIKE {quoted(_DOT_SEGMENT)}, {normalised_url}, {url})"
