"""Parse a record's free-text fields into typed values. Unparseable values become null."""

from reelmill.functions.expressions import quoted
from reelmill.functions.text import first_capture, full_match

# Placeholders for a missing title or source, and the unit suffix for durations.
UNTITLED = "未知电影"
UNKNOWN_SOURCE = "unknown"
MINUTES_SUFFIX = "分钟"

CRAWL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Patterns for the rating, year, date, duration and crawl time formats in the source data.
_RATING = r"[0-9]+(\.[0-9]+)?"
_YEAR = r"([0-9]{4})"
_DATE = r"\A((?!0000)[0-9]{4}[-年][0-9]{1,2}[-月][0-9]{1,2})"
_DURATION = rf"\A([0-9０-９]{{1,4}}){MINUTES_SUFFIX}\z"
_MONTH = r"\A([0-9]{4}-(?:0[1-9]|1[0-2]))"
_TIME = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_BRACKETED_TITLE = r"\A[^《]*+《([^》]*+)》"


def numeric_rating(rating: str = "rating") -> str:
    """Parse a plain decimal rating as a double. A bare cast would also accept `NaN` and `3D`."""
    return f"IF({full_match(rating, _RATING)}, try_cast({rating} AS DOUBLE), NULL)"


def rating_score(rating: str = "rating", strict: bool = False) -> str:
    """Return the numeric rating used for ranking. Missing or invalid ratings default to 0, or raise if `strict`."""
    fallback = (
        f"raise_error(concat('Not a numeric rating: ', coalesce({rating}, 'null')))"
        if strict
        else "0D"
    )
    return f"coalesce({numeric_rating(rating)}, {fallback})"


def release_year(year: str = "year", release_date: str = "release_date") -> str:
    """Extract the first four consecutive digits from the year field, falling back to the release date."""
    return f"CAST(coalesce({first_capture(year, _YEAR)}, {first_capture(release_date, _YEAR)}) AS INT)"


def release_day(release_date: str = "release_date") -> str:
    """Parse the leading date in `release_date`, or return null if it is not a valid calendar date."""
    return f"try_cast(translate({first_capture(release_date, _DATE)}, '年月', '--') AS DATE)"


def duration_minutes(duration: str = "duration") -> str:
    """Parse the duration in minutes from ASCII or full-width digits."""
    return f"CAST(translate({first_capture(duration, _DURATION)}, '０１２３４５６７８９', '0123456789') AS INT)"


def crawl_timestamp(crawl_time: str = "crawl_time") -> str:
    """Parse the crawl time as a `TIMESTAMP_NTZ`."""
    return f"IF({full_match(crawl_time, _TIME)}, try_cast({crawl_time} AS TIMESTAMP_NTZ), NULL)"


def crawl_month(crawl_time: str = "crawl_time") -> str:
    """Extract the `yyyy-MM` prefix from the crawl time."""
    return first_capture(crawl_time, _MONTH)


def format_timestamp_ntz(timestamp: str) -> str:
    """Format a `TIMESTAMP_NTZ` as `yyyy-MM-dd HH:mm:ss`.

    `date_format` converts through the session time zone and would shift a timestamp that falls in a
    daylight-saving gap.
    """
    return f"substring(CAST({timestamp} AS STRING), 1, {len(CRAWL_TIME_FORMAT)})"


def film_name(title: str = "title") -> str:
    """Extract the name from a title such as `2019年剧情《name》高清双语`, falling back to the full title."""
    return f"coalesce({first_capture(title, _BRACKETED_TITLE)}, {title})"


def source_or_unknown(source: str = "source") -> str:
    """Return the source, replacing null with `UNKNOWN_SOURCE`."""
    return f"coalesce({source}, {quoted(UNKNOWN_SOURCE)})"
