"""Generate small random tables of edge cases. All data is synthetic, including the malformed pages and files."""

import json
from datetime import datetime, timedelta
from random import Random

# The hour starting at this time does not exist in New York because of the daylight saving time (DST) transition.
BASE_TIME = datetime(2024, 3, 10, 2, 0)

GENRES = [
    "科幻",
    "剧情",
    "喜剧",
    "动作",
    "drama",
    "Drama",
    "a+b",
    "a",
    "b",
    "S.F.",
    "ＳＦ",
    "🎨动画",
    "科幻 ",
    "",
    None,
]
PEOPLE = [f"p{number}" for number in range(14)] + ["it's", "ﬀ", "😀", " p1", "", None]
TITLES = [
    "甲",
    "乙",
    "丙",
    "2019年《甲》高清",
    "《》",
    "《乙",
    "》《丙》《丁》",
    "Alpha",
    "　甲\x1f",
    "未知电影",
    " ",
    "",
    None,
]
RATINGS = [
    "8.5",
    "8.50",
    "9",
    "7.0",
    "0",
    "10",
    "007",
    "8.5\n",
    " 8",
    "8.",
    "NaN",
    "3D",
    "1e1",
    "８",
    "",
    None,
]
TIMESTAMPS = [
    "2024-03-10 02:30:00",
    "2024-03-10 02:30:00",
    "2024-05-01 00:00:00",
    "2024-06-30 23:59:59",
    "2025-01-02 03:04:05",
]
INVALID_TIMESTAMPS = [
    "2024-02-30 00:00:00",
    "2024-13-01 00:00:00",
    "0000-01-01 00:00:00",
    "2024-05-01 24:00:00",
    "x2024-05",
    "",
    None,
]
FIELD_VALUES = {
    "title": TITLES,
    "english_title": [
        "alpha / Beta",
        "BETA/Gamma",
        "gamma/ 乙",
        "É",
        "é",
        " / ",
        "",
        None,
    ],
    "release_date": [
        "2019-05-01上映",
        "2019年5月1日",
        "2020-02-29",
        "2019-02-29",
        "0000-01-01",
        "2019-1-123",
        "待定",
        "",
        None,
    ],
    "year": ["2019", "2020年", "120215", "２０１９", "不详", "", None, None],
    "rating": RATINGS,
    "summary": [
        'say "hi"\\ ${x}',
        "两行\n文字\r ",
        "😀😀😀",
        "四个汉字",
        "​ a\x00b\xa0",
        "",
        None,
    ],
    "duration": ["118分钟", "１2０分钟", "12345分钟", "90分钟\n", "分钟", "", None],
    "source": [
        "site_a",
        "site_a",
        "site_a",
        "site_b",
        "site_b",
        "Site_A",
        "unknown",
        " site_b",
        "a/b",
        "01",
        "",
        None,
    ],
    "crawl_time": TIMESTAMPS * 3 + INVALID_TIMESTAMPS,
}
HREFS = [
    *(
        "/films/1",
        "/films/2",
        "/films/../films/1",
        "/films/3?a=1&amp;b=2",
        " /films/4",
        "/FILMS/5",
        "/html/gndy/dyzz/1.html",
    ),
    *(
        "../m/1",
        "./m/./2/",
        "m/3/..",
        "?page=2",
        "#top",
        "//other.example/x/../y",
        "http://s.example/films/1",
    ),
    *("javascript:void(0)", "../../../up", "/a//b/?q=/../#/./", ""),
]
SOURCES = ["site_a", "site_b", "site_c", "site_d"] * 3 + ["site_e"]
HTTP_STATUSES = [200] * 9 + [204, 301, 404, 429, 503, None]
DECOY_HTML = """<!-- <h1>no</h1> --><SCRIPT>"<div class='pic'><a href='/no'>no</a></div></p>"</script><style>h1{}</style>"""


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    files = _random_snapshot_files(rng)
    return {
        "feeds": [
            dict(
                feed=feed,
                source="site_a",
                url_template=template,
                first_page=first,
                last_page=last,
                stride=stride,
            )
            for feed, template, first, last, stride in [
                ("f0", "http://s.example/list/{page}/?o={offset}", 1, 3, 30),
                ("f1", "http://s.example", -1, 2, 1),
                ("f2", "http://s.example/{page}{page}/{offset}", 3, 4, 2**31 - 1),
                ("none", "http://s.example/{page}", 5, 4, 1),
            ]
        ],
        "crawl_runs": [
            dict(
                run_id=run_id,
                started_at=BASE_TIME,
                closed_at=None if run_id in (2, 6) else BASE_TIME,
                target_count=target,
            )
            for run_id, target in [
                (1, 25),
                (2, 10),
                (2**40, None),
                (4, 0),
                (5, 3),
                (6, 5),
                (7, 5),
            ]
        ],
        "list_pages": _shuffle_with_duplicates(
            rng, [_random_list_page(rng, page_id) for page_id in _random_ids(rng, 150)]
        ),
        "detail_pages": _shuffle_with_duplicates(
            rng,
            [_random_detail_page(rng, page_id) for page_id in _random_ids(rng, 500)],
        ),
        "raw_movies": _shuffle_with_duplicates(
            rng,
            [
                dict(_random_record(rng), item_id=i, run_id=_random_run_id(rng))
                for i in _random_ids(rng, 200)
            ],
        ),
        "movies": [
            dict(
                _random_record(rng),
                record_id=i,
                snapshot_id=rng.choice([-1, 1, 1, 2, 3, 2**40]),
            )
            for i in _random_ids(rng, 400)
        ],
        "snapshot_files": files,
        "listing_lines": [
            _random_listing_line(rng, line_id, files)
            for line_id in _random_ids(rng, 80)
        ],
        "pages": [
            dict(page_id=page_id, html=_random_article_html(rng))
            for page_id in _random_ids(rng, 20)
        ],
    }


def _random_ids(rng, count):
    return [number * 2**29 for number in rng.sample(range(-count, 2 * count), count)]


def _random_run_id(rng):
    return rng.choice([1, 1, 1, 2, 2**40, 4, 5, 99])


def _random_timestamp(rng):
    return BASE_TIME + timedelta(
        minutes=rng.choice([0, 30, 60, 61, 90, 150, 60 * 24 * 40]),
        microseconds=rng.choice([0, 999999]),
    )


def _shuffle_with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 10
    return rng.sample(rows, len(rows))


def _random_array(rng, values, max_length):
    return (
        None
        if rng.random() < 0.1
        else rng.choices(
            values, range(len(values) + 3, 3, -1), k=rng.randint(0, max_length)
        )
    )


def _random_record(rng):
    return {
        **{field: rng.choice(values) for field, values in FIELD_VALUES.items()},
        "genres": _random_array(rng, GENRES, 6),
        "actors": _random_array(rng, PEOPLE, 6),
        "directors": _random_array(rng, PEOPLE, 2),
        "countries": _random_array(rng, ["北", "南", "　北", "", None], 3),
        "url": rng.choice(["hot", "hot", "", None] + [f"u{rng.randrange(250)}"] * 6),
    }


def _random_fetch(rng, page_id, html):
    truncated_html = html[
        : html.rindex("</div>", 0, rng.randint(len(html) // 2, len(html)))
    ]
    return dict(
        page_id=page_id,
        run_id=_random_run_id(rng),
        source=rng.choice(SOURCES),
        http_status=rng.choice(HTTP_STATUSES),
        fetched_at=_random_timestamp(rng),
        html=rng.choice(
            [html] * 10 + [truncated_html, truncated_html, "", None, '{"retry": 1 < 2}']
        ),
    )


def _random_list_page(rng, page_id):
    def random_links():
        templates = [
            '<a href="{}">x</a>',
            "<A data-href='/no' title='a>b' HREF='{}'>x</A>",
            '<a name="{}">x</a>',
        ]
        return "".join(
            rng.choices(templates, [4, 2, 1])[0].format(href)
            for href in rng.choices(HREFS, k=rng.randint(0, 5))
        )

    html = f"""{DECOY_HTML}<div class="movie-item-ad">{random_links()}</div><div class="x channel-detail">{random_links()}
        <div class='movie-item'><div>new</div>{random_links()}</div></div>
        <div class=co_content8><ul class="movie_list pic-list">
        <li><div class="pic">{random_links()}<img></div>{random_links()}</li></ul>{random_links()}</div>"""
    url = rng.choice(
        [
            "http://s.example/list/1/?o=0",
            "http://s.example",
            "https://t.example/a/b.html#end",
        ]
    )
    return dict(
        _random_fetch(rng, page_id, html),
        feed=rng.choice(["f0", "f1", "other"]),
        page_no=rng.randint(0, 4),
        url=url,
    )


def _random_detail_page(rng, page_id):
    def random_text():
        return rng.choice(
            [
                "甲",
                "乙 &amp; 丙",
                "&nbsp;丁&#x3000;",
                "<b>in</b>after",
                "a<!-- c -->b",
                "x<br>y",
                " ",
                "未知电影",
                "",
            ]
        )

    def random_names(max_count):
        return " / ".join(
            f'<a class="celebrity-name">{random_text()}</a>'
            for _ in range(rng.randint(0, max_count))
        )

    def maybe_include(markup):
        return markup if rng.random() < 0.8 else ""

    countries = rng.choice(["　北 / <b>南</b>//", "\n北\r南", "北\n南", " "])
    metadata_html = maybe_include(f"<li><span>国家/地区:</span>{countries}</li>")
    metadata_html += maybe_include(
        f"<li><span>{rng.choice('时片')}长:</span>　{rng.choice(['９０', '90', '90 / 95'])}分钟</li>"
    )
    lines = [
        f"◎译　　名 {random_text()}<br>",
        "◎年　　代<br>",
        "◎类　　别 甲 / 甲//乙<br>",
        f"◎产　　地{countries}<br>",
        "◎简　　介<br><br> 一\n二",
    ]
    html = f"""<!DOCTYPE html>{DECOY_HTML}<div class="info-bar">x</div>{maybe_include(f'<H1>{random_text()}</H1>')}
        <div class="clear movie-brief-container"><h1>{random_text()}</h1><div class="ename">{random_text()}</div>
        <ul><li>{random_names(3)}</li>{metadata_html}{maybe_include(f'<li>{random_text()}</li>')}</ul></div>
        <div class="index-left point"><span class="star-num">{random_text()}</span></div>
        <p class="dra description des">{random_text()}</p>
        <div>{maybe_include(f'<div class="celebrity-group director">{random_names(2)}</div>')}
        <div class="celebrity-group actor">{random_names(13)}</div></div>
        <div class="type type_a">{random_names(3)}</div><i class='pubdate time'>{random_text()}</i><ul class="info">{metadata_html}</ul>
        <div id="{rng.choice(['Zoom', 'Zoom', 'zoom'])}"><div>x</div>
        <p>{''.join(map(maybe_include, lines))}</p></div>◎年　　代 outside<br>"""
    request_url = "http://s.example/" + rng.choice(
        ["films/1", "films/1", "films/2", "html/gndy/dyzz/1.html", "up", "m/1", "never"]
    )
    return dict(
        _random_fetch(rng, page_id, html),
        request_url=request_url,
        url=rng.choice([request_url, "http://s.example/promoted"]),
    )


def _random_article_html(rng):
    paragraphs = "".join(
        rng.choice(["<p>one<!-- c --> two</p>", "<P> &lt;b&gt; <b>x", "<p><b>bold<br>"])
        for _ in range(13)
    )
    opening_tag = rng.choice(
        ['<html lang=" en">', "<HTML LANG=''>", "<html xml:lang='de'>", ""]
    )
    heading = rng.choice(["<h1>T&amp;t</h1>", "<h1><b>x</b></h1><h1>y</h1>", ""])
    menu = "<nav><a>A</a><a> </a><div><a>A<i>x</i></a></div></nav><a>no</a>"
    return rng.choice(
        [
            f"{opening_tag}{DECOY_HTML}{menu}<article>{heading}{paragraphs}</article><p>no"
        ]
        * 5
        + [None]
    )


def _random_snapshot_files(rng):
    def random_body():
        records = [
            {
                key: value
                for key, value in _random_record(rng).items()
                if rng.random() < 0.9
            }
            for _ in range(rng.choice([0, 2, 2, 40]))
        ]
        for record in records[: rng.randint(0, 12)]:
            key = rng.choice(
                [
                    "title",
                    "rating",
                    "genres",
                    "url",
                    "actors",
                    "Title",
                    "|title",
                    "last",
                ]
            )
            record[key] = rng.choice(
                [
                    7,
                    -0.5,
                    True,
                    "true",
                    "[]",
                    '["x"]',
                    "|",
                    [1],
                    ["x", ["y"]],
                    {"a": "b"},
                    [],
                    "@",
                ]
            )
        text = json.dumps(
            records, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 2])
        )
        text = text.replace('"@"', "8.50")
        malformed_bodies = [
            text[:-1],
            text + "]",
            text + " x",
            text + ",[{}]",
            "[{},]",
            "[null]",
            '["todo", 7]',
            "{}",
            "[{'a': 1}]",
            "",
            None,
        ]
        return rng.choice(
            [text] * 16 + ['[{"title": "a"}, {"title": "b"}]'] + malformed_bodies
        )

    folders = ["one", "one", "one", "two", "Two", "a/b", "..", "", "_x y:z", "长" * 100]
    file_names = [
        "movies_2_items_1.json",
        "movies_02_items_2 副本.json",
        "movies_.json",
        "movies_/../x.json",
        "movies_3_items_3.json",
    ]
    file_names += [
        f"movies_{'9' * 19}_items_.json",
        "genre_statistics.json",
        "movies_1.JSON",
        "movies_1.json.gz",
    ]
    return [
        dict(
            file_id=file_id,
            folder=rng.choice(folders),
            file_name=rng.choice(file_names),
            modified_at=_random_timestamp(rng),
            body=random_body(),
        )
        for file_id in _random_ids(rng, 120)
    ]


def _random_listing_line(rng, line_id, files):
    file = rng.choice(files)
    size = rng.choice([len((file["body"] or "").encode())] * 4 + [1, "1K", "9" * 19])
    line = f"-rw-r--r--   3 crawler films {size} 2024-01-01 10:00 /movie_data/{file['folder']}/{file['file_name']}"
    edge_case_lines = [
        f" {line}\r".replace("   ", "\t"),
        f"d{line[1:]}",
        f"Found {line}",
        line.replace(" 3 ", "　3\x1c"),
        line[:30],
        "",
        None,
    ]
    return dict(
        line_id=line_id,
        listing_id=line_id % 3,
        listed_at=_random_timestamp(rng),
        line_text=rng.choice([line] * 6 + edge_case_lines),
    )
