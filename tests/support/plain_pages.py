"""Brute-force reference implementations of the page jobs, built on the standard library's HTML parser."""

import re
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from html.parser import HTMLParser

from reelmill.schema import RECORD_FIELDS
from tests.support.tables import read_table_rows

UNTITLED = "未知电影"
LINK_RULES = {
    "site_a": ("/films/", [".movie-item a", ".channel-detail a"]),
    "site_b": ("", [".movie_list li a", ".pic a"]),
    "site_c": ("/html/gndy/dyzz/", [".co_content8 ul a"]),
    "site_d": ("", [".pic-list li a"]),
}


class Node:
    def __init__(self, tag, attributes, parent, start):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.start = start
        self.children, self.end, self.lead = [], None, ""

    def fits(self, step):
        name, _, position = step.partition(":")
        names = [
            self.tag,
            f"#{self.attributes.get('id')}",
            *(f".{c}" for c in self.attributes.get("class", "").split()),
        ]
        return name in names and (
            not position
            or self.parent.children[position == "last-child" and -1] is self
        )

    def ancestors(self):
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def matches(self, steps):
        return self.fits(steps[-1]) and (
            len(steps) == 1
            or any(ancestor.matches(steps[:-1]) for ancestor in self.ancestors())
        )


class Page(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.html = html
        self.open = Node("", [], None, 0)
        self.nodes = []
        self.text_nodes = []
        self.line_starts = [0, *(match.end() for match in re.finditer("\n", html))]
        self.feed(html)
        self.close()

    def position(self):
        line, column = self.getpos()
        return self.line_starts[line - 1] + column

    def handle_starttag(self, tag, attributes):
        node = Node(tag, attributes, self.open, self.position())
        self.open.children.append(node)
        self.nodes.append(node)
        if tag not in ("br", "img", "meta"):
            self.open = node

    def handle_endtag(self, tag):
        for node in [self.open, *self.open.ancestors()]:
            if node.tag == tag:
                node.end, self.open = self.position() + len(f"</{tag}>"), node.parent
                return

    def handle_data(self, text):
        self.text_nodes.append((self.open, text))
        if not self.open.children:
            self.open.lead += text

    def select(self, selector):
        return [node for node in self.nodes if node.matches(selector.split())]

    def texts(self, selector):
        selected = self.select(selector)
        return [text for node, text in self.text_nodes if node in selected]

    def text(self, selector):
        return next(iter(self.texts(selector)), "")

    def capture(self, selector, pattern, transform=str):
        match = re.search(
            pattern,
            "".join(
                self.html[node.start : node.end] for node in self.select(selector)[:1]
            ),
        )
        return match and transform(match[1])


def resolve(base_url, link):
    """Resolve a link against a base URL, following RFC 3986 section 5.2."""
    url_pattern = re.compile(
        r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.S
    )
    base_scheme, base_host, base_path, base_query, _ = url_pattern.fullmatch(
        base_url
    ).groups("")
    scheme, host, path, query, fragment = url_pattern.fullmatch(link).groups("")
    if not (scheme or host or path):
        return base_scheme + base_host + base_path + (query or base_query) + fragment
    if not (scheme or host):
        host = base_host
        if not path.startswith("/"):
            path = (
                "/"
                if base_host and not base_path
                else base_path[: base_path.rfind("/") + 1]
            ) + path
    segments = []
    while path:
        if dot_match := re.match(r"\.\.?(/|\Z)", path):
            path = path[dot_match.end() :]
        elif dot_match := re.match(r"/(\.\.?)(/|\Z)", path):
            path = "/" + path[dot_match.end() :]
            segments = segments[:-1] if dot_match[1] == ".." else segments
        else:
            segments.append(re.match("/?[^/]*", path)[0])
            path = path[len(segments[-1]) :]
    return (scheme or base_scheme) + host + "".join(segments) + query + fragment


def strip_whitespace(value):
    if isinstance(value, list):
        return [item.strip() for item in value if item.strip()]
    return value and value.strip()


def extract_site_fields(source, html):
    page = Page(html)
    container = ".movie-brief-container"
    country_pattern = r"国家/地区:</span>\s*(.+?)</li>"
    split_on_slash = re.compile("/").split
    format_minutes = "{}分钟".format
    common = dict(
        title=page.text("h1"),
        actors=page.texts(".actor a")[:10],
        directors=page.texts(".director a"),
    )
    if source == "site_a":
        fields = dict(
            title=page.text(f"{container} h1"),
            english_title=page.text(f"{container} .ename"),
            genres=page.texts(f"{container} li:first-child a"),
            release_date=page.text(f"{container} li:last-child"),
            rating=page.text(".index-left .star-num"),
            actors=page.texts(".celebrity-group:last-child .celebrity-name")[:10],
            directors=page.texts(".celebrity-group:first-child .celebrity-name"),
            summary=page.text(".dra"),
            countries=page.capture(container, country_pattern, split_on_slash),
            duration=page.capture(
                container, r"时长:</span>\s*(\d+)分钟", format_minutes
            ),
        )
    elif source == "site_b":
        fields = dict(
            common,
            genres=page.texts(".type_a a"),
            release_date=page.text(".pubdate"),
            rating=page.text(".point span"),
            summary=page.text(".description"),
            countries=page.capture(".info", country_pattern, split_on_slash),
            duration=page.capture(
                ".info", r"片长:</span>\s*(\d+).*?分钟", format_minutes
            ),
        )
    elif source == "site_c":
        fields = dict(
            title=page.text("h1"),
            english_title=page.capture("#Zoom", "◎译　　名(.*?)<br>"),
            year=page.capture("#Zoom", "◎年　　代(.*?)<br>"),
            genres=page.capture("#Zoom", "◎类　　别(.*?)<br>", split_on_slash),
            countries=page.capture("#Zoom", "◎产　　地(.*?)<br>", split_on_slash),
            summary=page.capture("#Zoom", "(?s)◎简　　介<br><br>(.*?)</p>"),
        )
    else:
        fields = dict(
            common,
            genres=page.texts(".type a"),
            release_date=page.text(".time"),
            summary=page.text(".des"),
        )
    return {
        **{name: strip_whitespace(value) for name, value in fields.items()},
        "title": strip_whitespace(fields["title"]) or UNTITLED,
    }


def pick(row, *names, **extra_fields):
    return {**{name: row[name] for name in names}, **extra_fields}


def read_distinct_pages(folder, table):
    return [
        page
        for _, page in sorted(
            {page["page_id"]: page for page in read_table_rows(folder, table)}.items()
        )
    ]


def usable(folder, table):
    return [
        page
        for page in read_distinct_pages(folder, table)
        if page["http_status"] in range(200, 300) and page["html"] is not None
    ]


def links(folder):
    for page in usable(folder, "list_pages"):
        prefix, selectors = LINK_RULES.get(page["source"], ("", []))
        hrefs = [
            node.attributes.get("href")
            for selector in selectors
            for node in Page(page["html"]).select(selector)
        ]
        for position, link in enumerate(
            (href for href in hrefs if href and href.startswith(prefix)), 1
        ):
            yield dict(page, place=position, link=link, url=resolve(page["url"], link))


def records(folder):
    for page in usable(folder, "detail_pages"):
        if page["source"] in LINK_RULES:
            fields = extract_site_fields(page["source"], page["html"])
            yield {
                **dict.fromkeys(RECORD_FIELDS),
                **page,
                **fields,
                "crawl_time": f"{page['fetched_at']:%Y-%m-%d %H:%M:%S}",
            }


def extract_list_links(folder):
    return [
        pick(link, "page_id", "place", "run_id", "source", "link", "url")
        for link in links(folder)
    ]


def first_sight_links(folder):
    seen = {}
    for link in links(folder):
        key = link["url"] if link["source"] in ("site_a", "site_c") else link["link"]
        seen.setdefault(
            (link["run_id"], key),
            pick(link, "run_id", "source", "url", "page_id", "feed", seen_key=key),
        )
    return list(seen.values())


def unseen_links(folder):
    known_urls = {movie["url"] for movie in read_table_rows(folder, "movies")}
    fetch_times_by_url = defaultdict(dict)
    for link in links(folder):
        fetch_times_by_url[link["url"]][link["page_id"]] = link["fetched_at"]
    return [
        dict(url=url, pages=len(fetch_times), first_seen_at=min(fetch_times.values()))
        for url, fetch_times in fetch_times_by_url.items()
        if url not in known_urls
    ]


def feed_yield(folder):
    all_links, result = list(links(folder)), []
    for feed in read_table_rows(folder, "feeds"):
        seeds = set(range(feed["first_page"], feed["last_page"] + 1))
        pages = [
            page
            for page in usable(folder, "list_pages")
            if page["feed"] == feed["feed"]
        ]
        feed_urls = {link["url"] for link in all_links if link["feed"] == feed["feed"]}
        result.append(
            dict(
                feed=feed["feed"],
                seeds=len(seeds),
                seeds_fetched=len(seeds & {page["page_no"] for page in pages}),
                pages=len(pages),
                empty_pages=len(
                    {page["page_id"] for page in pages}
                    - {link["page_id"] for link in all_links}
                ),
                urls=len(feed_urls),
                exclusive_urls=len(
                    feed_urls
                    - {
                        link["url"]
                        for link in all_links
                        if link["feed"] != feed["feed"]
                    }
                ),
            )
        )
    return result


def resume_stopped_crawl(folder):
    stopped_run_ids = {
        run["run_id"]
        for run in read_table_rows(folder, "crawl_runs")
        if run["closed_at"] is None
    }
    pending = {(link["run_id"], "detail", link["url"]) for link in links(folder)}
    for feed in read_table_rows(folder, "feeds"):
        for page in range(feed["first_page"], feed["last_page"] + 1):
            pending |= {
                (
                    run_id,
                    "list",
                    feed["url_template"].format(
                        page=page, offset=(page - 1) * feed["stride"]
                    ),
                )
                for run_id in stopped_run_ids
            }
    pending -= {
        (page["run_id"], "list", page["url"]) for page in usable(folder, "list_pages")
    }
    pending -= {
        (page["run_id"], "detail", page["request_url"])
        for page in usable(folder, "detail_pages")
    }
    return [
        dict(run_id=run_id, kind=kind, url=url)
        for run_id, kind, url in pending
        if run_id in stopped_run_ids
    ]


def parse_site_pages(folder, source):
    pages = [
        page for page in usable(folder, "detail_pages") if page["source"] == source
    ]
    return [
        pick(page, "page_id", "url", **extract_site_fields(source, page["html"]))
        for page in pages
    ]


def parse_site_a_pages(folder):
    return parse_site_pages(folder, "site_a")


def parse_site_b_pages(folder):
    return parse_site_pages(folder, "site_b")


def parse_site_c_pages(folder):
    return parse_site_pages(folder, "site_c")


def parse_site_d_pages(folder):
    return parse_site_pages(folder, "site_d")


def extract_fields_by_spec(folder):
    result = []
    for row in read_table_rows(folder, "pages"):
        page = Page(
            re.sub(
                r"(?is)<!--.*?-->|<script.*?</script>|<style.*?</style>",
                "",
                row["html"] or "",
            )
        )
        title = next((node.lead.strip() for node in page.select("h1")), "")
        result.append(
            dict(
                page_id=row["page_id"],
                title=title,
                labels=strip_whitespace([node.lead for node in page.select("nav a")]),
                paragraphs=strip_whitespace(
                    [node.lead for node in page.select("article p")[:10]]
                ),
                lang=next(
                    (
                        strip_whitespace(node.attributes.get("lang"))
                        for node in page.select("html")
                    ),
                    None,
                ),
                accepted=title != "",
            )
        )
    return result


def quarantine_detail_pages(folder):
    result = []
    for page in read_distinct_pages(folder, "detail_pages"):
        error_flags = {
            "no_response": page["http_status"] is None,
            "http_error": page["http_status"] not in range(200, 300),
            "empty_body": not page["html"],
            "unknown_source": page["source"] not in LINK_RULES,
            "untitled": extract_site_fields(page["source"], page["html"] or "")["title"]
            == UNTITLED,
        }
        if reason := next(filter(error_flags.get, error_flags), None):
            result.append(
                pick(page, "page_id", "run_id", "source", "url", reason=reason)
            )
    return result


def selector_drift(folder):
    fill_flags = defaultdict(lambda: defaultdict(list))
    for record in records(folder):
        for field in ["title", "genres", "summary"] + ["rating"] * (
            record["source"] in ("site_a", "site_b")
        ):
            is_filled = (
                record["title"] != UNTITLED if field == "title" else bool(record[field])
            )
            fill_flags[record["source"], field][record["crawl_time"][:7]].append(
                is_filled
            )
    result = []
    for (source, field), flags_by_month in fill_flags.items():
        for month, current in flags_by_month.items():
            prior = [
                flag
                for other in flags_by_month
                if other < month
                for flag in flags_by_month[other]
            ]
            result.append(
                dict(
                    source=source,
                    month=month,
                    field=field,
                    pages=len(current),
                    filled=sum(current),
                    share=sum(current) / len(current),
                    earlier_share=sum(prior) / len(prior) if prior else None,
                    dropped=bool(prior)
                    and Fraction(sum(current), len(current))
                    < Fraction(sum(prior), 2 * len(prior)),
                )
            )
    return result


def reparse_page_archive(folder):
    ordered = sorted(
        records(folder), key=lambda record: (record["fetched_at"], record["page_id"])
    )
    return list(
        {
            r["url"]: pick(r, "page_id", *RECORD_FIELDS)
            for r in ordered
            if r["title"] != UNTITLED
        }.values()
    )


def get_records_until_target(folder):
    """Yield each run's records until it reaches its target count. `seq` is None for rejected records."""
    pending_requests = {
        (link["run_id"], link["source"], link["url"])
        for link in first_sight_links(folder)
    }
    targets = {
        run["run_id"]: run["target_count"]
        for run in read_table_rows(folder, "crawl_runs")
        if run["target_count"] is not None
    }
    saved_counts = Counter()
    for record in records(folder):
        run_id = record["run_id"]
        request = (record["run_id"], record["source"], record["request_url"])
        if request in pending_requests and saved_counts[run_id] < targets.get(
            run_id, 2000
        ):
            saved_counts[run_id] += (has_title := record["title"] != UNTITLED)
            yield pick(
                record,
                "run_id",
                "page_id",
                *RECORD_FIELDS,
                seq=saved_counts[run_id] if has_title else None,
            )
        pending_requests.discard(request)


def crawl_to_snapshot(folder):
    return [record for record in get_records_until_target(folder) if record["seq"]]


def crawl_to_report(folder):
    records_by_run, result = defaultdict(list), []
    for record in get_records_until_target(folder):
        records_by_run[record["run_id"]].append(record)
    for run in read_table_rows(folder, "crawl_runs"):
        if run["closed_at"] is not None:
            run_records, target = records_by_run[run["run_id"]], (
                2000 if run["target_count"] is None else run["target_count"]
            )
            saved = [record for record in run_records if record["seq"]]
            source_counts = Counter(sorted(record["source"] for record in saved))
            top_genres = dict(
                Counter(
                    genre for record in saved for genre in record["genres"] or []
                ).most_common(15)
            )
            result.append(
                dict(
                    run_id=run["run_id"],
                    saved=len(saved),
                    rejected=len(run_records) - len(saved),
                    close_reason=(
                        "target_reached" if len(saved) >= target else "finished"
                    ),
                    genres_found=len(
                        {
                            genre
                            for record in run_records
                            for genre in record["genres"] or []
                        }
                    ),
                    snapshot_name=(
                        f"movies_{len(saved)}_items_{run['closed_at']:%Y%m%d_%H%M%S}.json"
                        if saved
                        else None
                    ),
                    sources=list(source_counts),
                    source_records=list(source_counts.values()),
                    top_genres=list(top_genres),
                    top_counts=list(top_genres.values()),
                )
            )
    return result


def stream_new_links(folder):
    return [
        dict(run_id=run_id, url=url)
        for run_id, url in {(link["run_id"], link["url"]) for link in links(folder)}
    ]


def stream_finalize_snapshot(folder):
    page_ids = defaultdict(list)
    for record in records(folder):
        for genre in record["genres"] or []:
            if record["title"] != UNTITLED:
                page_ids[record["source"], genre].append(record["page_id"])
    return [
        dict(source=source, genre=genre, occurrences=len(ids), records=len(set(ids)))
        for (source, genre), ids in page_ids.items()
    ]


def stream_link_fetch_match(folder):
    fetch_times, result = defaultdict(list), {}
    for page in usable(folder, "detail_pages"):
        fetch_times[page["run_id"], page["request_url"]].append(page["fetched_at"])
    for link in links(folder):
        listed_at = link["fetched_at"]
        times_in_window = [
            ts
            for ts in fetch_times[link["run_id"], link["url"]]
            if listed_at <= ts <= listed_at + timedelta(hours=1)
        ]
        result[link["page_id"], link["url"]] = pick(
            link,
            "page_id",
            "url",
            listed_at=listed_at,
            fetched_at=min(times_in_window, default=None),
        )
    return list(result.values())
