"""Brute-force reference implementations of the snapshot jobs, built on the standard library's JSON parser."""

import json
import re
from collections import Counter
from dataclasses import dataclass
from statistics import fmean

from reelmill.schema import LIST_FIELDS, RECORD_FIELDS
from tests.support.tables import read_table_rows


@dataclass
class JsonNumber:
    text: str


def parse_json_objects(body):
    """Parse `body` as a strict JSON array of objects, returning None for any other input."""
    try:
        value = json.loads(
            body or "", parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
        )
    except ValueError:
        return None
    return (
        value
        if isinstance(value, list) and all(isinstance(item, dict) for item in value)
        else None
    )


def coerce_field(record, field):
    value = record.get(field)
    if field in LIST_FIELDS:
        return (
            value
            if isinstance(value, list)
            and all(isinstance(item, str | None) for item in value)
            else None
        )
    return value if isinstance(value, str) else getattr(value, "text", None)


def snapshots(folder):
    """Return the snapshot files from oldest to newest, each with its parsed body under `objects`."""
    files = sorted(
        read_table_rows(folder, "snapshot_files"),
        key=lambda file: (file["modified_at"], file["file_id"]),
    )
    return [
        dict(f, objects=parse_json_objects(f["body"]))
        for f in files
        if re.fullmatch(r"(?s)movies_.*\.json", f["file_name"])
    ]


def load_snapshot_records(folder):
    return [
        dict(
            file_id=file["file_id"],
            seq=seq,
            **{field: coerce_field(record, field) for field in RECORD_FIELDS},
        )
        for file in snapshots(folder)
        for seq, record in enumerate(file["objects"] or [], 1)
    ]


def validate_snapshot_files(folder):
    def has_type_mismatch(record, field):
        return (
            isinstance(record.get(field), JsonNumber)
            or record.get(field) is not None
            and coerce_field(record, field) is None
        )

    result = []
    for file in snapshots(folder):
        objects, count_match = file["objects"], re.match(
            "movies_([0-9]{1,18})_items_", file["file_name"]
        )
        row = dict(
            file_id=file["file_id"], named_count=count_match and int(count_match[1])
        )
        if objects is None:
            row.update(
                dict.fromkeys(["records", "untitled", "unknown_keys", "mistyped"])
            )
            verdicts = {"unreadable": file["body"] is None, "invalid": True}
        else:
            row.update(
                records=len(objects),
                untitled=sum(
                    not (isinstance(record.get("title"), str) and record["title"])
                    for record in objects
                ),
                unknown_keys=sum(
                    not record.keys() <= set(RECORD_FIELDS) for record in objects
                ),
                mistyped=sum(
                    any(has_type_mismatch(record, field) for field in RECORD_FIELDS)
                    for record in objects
                ),
            )
            verdicts = {
                "empty": not objects,
                "count_differs": row["named_count"] not in (None, len(objects)),
                "bad_records": row["untitled"] or row["mistyped"],
                "ok": True,
            }
        result.append(
            dict(
                row, verdict=next(verdict for verdict in verdicts if verdicts[verdict])
            )
        )
    return result


def snapshot_genre_reports(folder):
    result = []
    for file in snapshots(folder):
        if file["objects"] is not None:
            genre_lists = [
                sorted(g for g in coerce_field(record, "genres") or [] if g is not None)
                for record in file["objects"]
            ]
            genre_counts = Counter(
                sorted(genre for genres in genre_lists for genre in genres)
            )
            combination_counts = dict(
                Counter(
                    "+".join(genres) for genres in genre_lists if len(genres) > 1
                ).most_common(20)
            )
            result.append(
                dict(
                    file_id=file["file_id"],
                    movies_count=len(genre_lists),
                    genres_found=list(genre_counts),
                    genre_counts=list(genre_counts.values()),
                    combinations=list(combination_counts),
                    combination_counts=list(combination_counts.values()),
                )
            )
    return result


def publish_latest_snapshot(folder):
    result = []
    for folder_name, file in {
        file["folder"]: file for file in snapshots(folder)
    }.items():
        is_valid = file["objects"] is not None
        result.append(
            dict(
                folder=folder_name,
                file_id=file["file_id"],
                file_name=file["file_name"],
                published=is_valid,
                records=len(file["objects"]) if is_valid else None,
                store_path=(
                    f"/movie_data/{folder_name}/{file['file_name']}"
                    if is_valid
                    else None
                ),
                size_bytes=len(file["body"].encode()) if is_valid else None,
            )
        )
    return result


def fetch_snapshot_preview(folder):
    def format_field(record, field):
        return (
            "N/A"
            if coerce_field(record, field) is None
            else coerce_field(record, field)
        )

    file_by_folder, result = {}, []
    for file in sorted(reversed(snapshots(folder)), key=lambda file: file["file_name"]):
        file_by_folder.setdefault(file["folder"], file)
    for folder_name, file in file_by_folder.items():
        objects = file["objects"] or []
        ratings = [
            float(format_field(r, "rating"))
            for r in objects
            if re.fullmatch(r"[0-9]+(\.[0-9]+)?", format_field(r, "rating"))
        ]
        file_stats = dict(
            folder=folder_name,
            file_id=file["file_id"],
            records=None if file["objects"] is None else len(objects),
            avg_rating=fmean(ratings) if ratings else None,
            max_rating=max(ratings, default=None),
            min_rating=min(ratings, default=None),
        )
        rows = [
            dict(
                file_stats,
                place=i,
                title=format_field(r, "title"),
                rating=format_field(r, "rating"),
            )
            for i, r in enumerate(objects[:5], 1)
        ]
        result += rows or [dict(file_stats, place=0, title=None, rating=None)]
    return result


def stream_snapshot_arrivals(folder):
    latest = {
        (file["folder"], file["file_name"]): file
        for file in snapshots(folder)
        if file["objects"] is not None
    }
    return [
        dict(
            folder=file["folder"],
            file_name=file["file_name"],
            file_id=file["file_id"],
            records=len(file["objects"]),
            urls=len(
                {
                    record["url"]
                    for record in file["objects"]
                    if isinstance(record.get("url"), str)
                }
            ),
        )
        for file in latest.values()
    ]


def analyse_snapshot_store(folder):
    def parse_rating_or_zero(record):
        rating = coerce_field(record, "rating") or ""
        return float(rating) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", rating) else 0.0

    files = sorted(
        {
            (file["folder"], file["file_name"]): file["objects"]
            for file in snapshots(folder)
        }.items()
    )
    records = [record for _, objects in files for record in objects or []]
    genre_lists = [
        [genre for genre in coerce_field(record, "genres") or [] if genre is not None]
        for record in records
    ]
    genre_counts = Counter(genre for genres in genre_lists for genre in genres)
    combination_counts = Counter(
        "+".join(sorted(genres)) for genres in genre_lists if len(genres) > 1
    )
    ranked_sci_fi = sorted(
        (record for record, genres in zip(records, genre_lists) if "科幻" in genres),
        key=parse_rating_or_zero,
        reverse=True,
    )
    sections = {
        "movies_count": [(None, len(records), None)],
        "genres_found": [(None, len(genre_counts), None)],
        "genre_stats": [
            (genre, n, 100 * n / len(records))
            for genre, n in genre_counts.most_common()
        ],
        "genre_combinations": [
            (combination, n, None)
            for combination, n in combination_counts.most_common(20)
        ],
        "top_movies": [
            (coerce_field(record, "title"), None, parse_rating_or_zero(record))
            for record in ranked_sci_fi[:5]
        ],
        "files": [
            ("/".join(key), None if objects is None else len(objects), None)
            for key, objects in files
        ],
    }
    return [
        dict(section=section, place=position, name=name, n=n, value=value)
        for section, rows in sections.items()
        for position, (name, n, value) in enumerate(rows, 1)
    ]
