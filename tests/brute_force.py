"""Naive single-machine reference implementations of the steps that cannot be expressed in SQL."""

from __future__ import annotations

import base64
import gzip
import html
import io
import json
import re
import tarfile
import zlib
from html.parser import HTMLParser

import pyarrow.parquet as pq

FEET = ("11", "100", "001", "10", "01")


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def tokens(text: str) -> list[tuple[str, str]]:
    """Tokenize text, returning each token with and without its leading and trailing apostrophes."""
    normalized = re.sub("[^a-z']", " ", text.replace("\n", " nnn ").lower())
    return [
        (raw, re.sub(r"^'\b|\b'$", "", raw))
        for raw in re.sub(r"'s\b", "", normalized).split()
    ]


class StressScanner:
    """Compute stress strings from the dictionary and predictor output in a data directory."""

    def __init__(self, data_dir: str) -> None:
        dictionary_entries = [
            (row["word"], row["stress"]) for row in table(data_dir, "stress_dictionary")
        ]
        lines = [row["line"] or "" for row in table(data_dir, "predictor_lines")]
        self.entries = dict(
            sorted(
                (entry for entry in dictionary_entries if None not in entry),
                reverse=True,
            )
        )
        self.guesses = dict(
            sorted(
                (x.split(",") for x in lines if re.fullmatch("[^,]+,[012]*", x)),
                reverse=True,
            )
        )

    def stress(self, text: str) -> str:
        return "".join(
            (
                "9"
                if word == "nnn"
                else self.entries.get(
                    raw, self.entries.get(word, self.guesses.get(word, "9"))
                )
            )
            for raw, word in tokens(text)
        )


def compute_rates(stress: str) -> list[float | None]:
    return [stress.count(foot) / len(stress) if stress else None for foot in FEET]


def extract_archive_files(content: bytes) -> list[tuple[str, bytes]] | None:
    try:
        with tarfile.open(
            fileobj=io.BytesIO(gzip.decompress(content)), mode="r:"
        ) as archive:
            return [
                (member.name, archive.extractfile(member).read())
                for member in archive
                if member.isfile()
            ]
    except (tarfile.TarError, OSError, EOFError, zlib.error):
        return None


def uploads(data_dir: str) -> list[dict]:
    """Return deduplicated uploads with their batch id and, for valid uploads, their decoded content."""
    uploads_by_id = {row["upload_id"]: row for row in table(data_dir, "uploads")}
    for upload in uploads_by_id.values():
        body = (
            "?" if upload["body"] is None else re.sub("[ \t\r\n]", "", upload["body"])
        )
        is_valid = (
            upload["file_name"]
            and re.fullmatch(
                "([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", body
            )
            and upload["content_type"] in ("text/plain", "application/x-gzip")
        )
        upload["content"] = base64.b64decode(body) if is_valid else None
        upload["batch_id"] = f"{upload['received_at']:%Y%m%d%H%M%S}"
    return list(uploads_by_id.values())


def expected_bronze_files(data_dir: str) -> list[dict]:
    files = []
    for upload in uploads(data_dir):
        if upload["content"] is None:
            continue
        if upload["content_type"] == "text/plain":
            members = [(0, (upload["file_name"], upload["content"]))]
        else:
            members = enumerate(extract_archive_files(upload["content"]) or [], start=1)
        for member_no, (path, content) in members:
            files.append(
                {
                    **upload,
                    "member_no": member_no,
                    "file_name": path.split("/")[-1],
                    "content": content,
                }
            )
    return [file for file in files if not file["file_name"].startswith("._")]


def parse_feed_record(line: str | None) -> tuple[str, str | None, str | None]:
    if not (line or "").strip(" \t\r\n"):
        return "blank", None, None
    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "bad_json", None, None
    if not all(isinstance(record.get(field), str) for field in ("name", "text")):
        return "bad_fields", None, None
    return "ok", record["name"], record["text"]


class _PageTextParser(HTMLParser):
    HIDDEN = {"head", "script", "style", "nav", "footer"}
    BREAKING = {"br", "p", "div", "li", "article", "h1", "h2", "h3", "h4", "h5", "h6"}

    def __init__(self) -> None:
        super().__init__()
        self.depth, self.text = 0, ""

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.depth = 0 if tag == "body" else self.depth + (tag in self.HIDDEN)
        self.handle_data("\0" * (tag in self.BREAKING))

    def handle_endtag(self, tag: str) -> None:
        self.depth = max(self.depth - (tag in self.HIDDEN), 0)
        self.handle_data("\0" * (tag in self.BREAKING))

    def handle_data(self, data: str) -> None:
        self.text += "" if self.depth else re.sub("[\r\n\t]", " ", data)


def extract_page_text(page: str | None) -> str | None:
    if page is None:
        return None
    parser = _PageTextParser()
    # Escape ampersands to defer entity decoding until markup is removed; the suffix closes any unterminated comment.
    parser.feed(page.replace("&", "&amp;") + "<!-- -->")
    lines = html.unescape(parser.text).replace("\xa0", " ").split("\0")
    return "\n".join(
        filter(None, (re.sub(" +", " ", line).strip(" ") for line in lines))
    )
