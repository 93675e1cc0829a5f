"""Per-site extraction rules for list page links and detail page fields."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from reelmill.functions.fields import MINUTES_SUFFIX
from reelmill.operators.extraction import (
    Specification,
    all_texts,
    regex_capture,
    first_text,
)

MAX_LEAD_ACTORS = 10


@dataclass(frozen=True)
class Site:
    """Extraction rules for one site.

    Links are extracted in selector order and must start with `link_prefix`. `remembered_by` sets the
    deduplication key within a crawl run: the absolute `url` or the raw `link`.
    """

    link_selectors: Sequence[str]
    fields: Specification
    link_prefix: str = ""
    remembered_by: Literal["url", "link"] = "url"


Sites = Mapping[str, Site]

# Selectors, link prefixes and labelled-field regexes for the four sites. In a regex, `(?dU)` makes `\s` and
# `\d` Unicode-aware and lets `.` match anything but a line feed; `(?s)` lets it match any character.
_COUNTRIES_PATTERN = r"(?dU)国家/地区:</span>\s*(.+?)</li>"

SITES: Sites = {
    "site_a": Site(
        link_selectors=(".movie-item a", ".channel-detail a"),
        link_prefix="/films/",
        fields={
            "title": first_text(".movie-brief-container h1"),
            "english_title": first_text(".movie-brief-container .ename"),
            "genres": all_texts(".movie-brief-container li:first-child a"),
            "release_date": first_text(".movie-brief-container li:last-child"),
            "rating": first_text(".index-left .star-num"),
            "actors": all_texts(
                ".celebrity-group:last-child .celebrity-name", MAX_LEAD_ACTORS
            ),
            "directors": all_texts(".celebrity-group:first-child .celebrity-name"),
            "summary": first_text(".dra"),
            "countries": regex_capture(
                ".movie-brief-container", _COUNTRIES_PATTERN, split="/"
            ),
            "duration": regex_capture(
                ".movie-brief-container",
                r"(?dU)时长:</span>\s*(\d+)分钟",
                suffix=MINUTES_SUFFIX,
            ),
        },
    ),
    "site_b": Site(
        link_selectors=(".movie_list li a", ".pic a"),
        remembered_by="link",
        fields={
            "title": first_text("h1"),
            "genres": all_texts(".type_a a"),
            "release_date": first_text(".pubdate"),
            "rating": first_text(".point span"),
            "actors": all_texts(".actor a", MAX_LEAD_ACTORS),
            "directors": all_texts(".director a"),
            "summary": first_text(".description"),
            "countries": regex_capture(".info", _COUNTRIES_PATTERN, split="/"),
            "duration": regex_capture(
                ".info", r"(?dU)片长:</span>\s*(\d+).*?分钟", suffix=MINUTES_SUFFIX
            ),
        },
    ),
    "site_c": Site(
        link_selectors=(".co_content8 ul a",),
        link_prefix="/html/gndy/dyzz/",
        fields={
            "title": first_text("h1"),
            "english_title": regex_capture("#Zoom", "(?d)◎译　　名(.*?)<br>"),
            "year": regex_capture("#Zoom", "(?d)◎年　　代(.*?)<br>"),
            "genres": regex_capture("#Zoom", "(?d)◎类　　别(.*?)<br>", split="/"),
            "countries": regex_capture("#Zoom", "(?d)◎产　　地(.*?)<br>", split="/"),
            "summary": regex_capture("#Zoom", "(?s)◎简　　介<br><br>(.*?)</p>"),
        },
    ),
    "site_d": Site(
        link_selectors=(".pic-list li a",),
        remembered_by="link",
        fields={
            "title": first_text("h1"),
            "genres": all_texts(".type a"),
            "release_date": first_text(".time"),
            "actors": all_texts(".actor a", MAX_LEAD_ACTORS),
            "directors": all_texts(".director a"),
            "summary": first_text(".des"),
        },
    ),
}
