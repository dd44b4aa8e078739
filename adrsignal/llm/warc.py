"""Web archives (WARC) of crawled pages, and one ordered index over all of them.

Tasks write archive files side by side; a payload that another record already
holds is stored as a revisit.  Reading an archive gives a run of index entries
sorted by URL key and time.  Runs are cut at common split points, and each key
range merges its pieces of all runs with a loser tree, which puts the capture
histories of all archives in one global order.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrsignal.llm.common import small_text_batches
from adrsignal.session import scratch_path, staged

# Payloads from this size on are stored once.
LEAST_SHARED_BYTES = 1000
ARCHIVE_BYTES = 64 * 2 ** 20
# Index entries merged by one task, about, and how many of them vote on where ranges end.
RANGE_ENTRIES = 200_000
VOTES = 20

ENTRY = {"url_key": "string", "captured": "string", "page_id": "long", "url": "string", "record_type": "string",
         "payload_bytes": "long", "payload_digest": "string", "refers_to": "string", "offset": "long", "length": "long"}
RUN = "archive string, " + ", ".join(f"{name} array<{kind}>" for name, kind in ENTRY.items())
ORDER = ("url_key", "captured", "page_id")
PAGE_URN = "urn:page:"


def url_key(url: str) -> str:
    """The sort key of a URL: host labels from the top level down, then path and query."""
    try:
        parts = urlsplit(url.lower())
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return url.lower()
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{'?' * bool(parts.query)}{parts.query}"


def warc_record(page_id: int, url: str | None, captured: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One gzip member with a response, or with a revisit that keeps only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{PAGE_URN}{page_id}>",
            f"WARC-Date: {captured}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{PAGE_URN}{refers_to}>"]
    block = http if revisit else http + payload
    head.append(f"Content-Length: {len(block)}")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add digest and refers_to: of equal payloads that are large enough, the largest page_id is the one stored.

    refers_to is text, since pandas would turn integers with nulls into doubles.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.where("page_id is not null").select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    large = F.octet_length("html") >= LEAST_SHARED_BYTES
    stored = staged(pages.where(large).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
                    .where("n > 1").select("digest", "stored"), "repeated-payloads")
    refers_to = F.when(large & (F.col("stored") != F.col("page_id")), F.col("stored"))
    return pages.join(stored, "digest", "left").select("page_id", "url", "html", "digest", refers_to.cast("string").alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, captured: datetime | None = None) -> DataFrame:
    """Write a record for each page to gzip archives in ``folder``; returns (archive, records).

    ``pages`` has page_id, url and html; null html is an empty payload, and
    pages without an id are left out.  Each row gets a record.  The folder is one that all executors reach under the same URI.  File names are
    unique to each attempt of a task and only those of finished tasks are
    returned, so archives of lost or repeated attempts are never read.
    """
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        out, done, count = None, [], 0
        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*(batch[name] for name in ("page_id", "url", "html", "digest", "refers_to"))):
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                out.write(warc_record(page_id, url, date, html.encode(), digest, refers_to))
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = done.append((name, count))
        if out is not None:
            out.close()
            done.append((name, count))
        yield pd.DataFrame(done, columns=["archive", "records"])
    small_text_batches(pages.sparkSession)
    return staged(with_revisits(pages).mapInPandas(write, "archive string, records long"), "archives")


def gzip_members(stream) -> Iterator[tuple[int, int, bytes]]:
    """(offset, length, content) of each member of a gzip stream."""
    start, rest = 0, b""
    while rest or (rest := stream.read(2 ** 18)):
        member, parts, taken = zlib.decompressobj(31), [], 0
        while not member.eof:
            rest = rest or stream.read(2 ** 18)
            if not rest:
                raise EOFError("the archive ends inside a record")
            parts.append(member.decompress(rest))
            taken += len(rest) - len(member.unused_data)
            rest = member.unused_data
        yield start, taken, b"".join(parts)
        start += taken


def index_entry(offset: int, length: int, record: bytes) -> tuple:
    """The index entry of a record, in the order of ENTRY.  The digest of a stored payload is checked."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line[16:]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    page = lambda value: value.strip("<>").removeprefix(PAGE_URN) if value else None
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    url = fields.get("WARC-Target-URI")
    return (url_key(url or ""), fields["WARC-Date"], int(page(fields["WARC-Record-ID"])), url, kind, size, digest,
            page(fields.get("WARC-Refers-To")), offset, length)


def read_runs(archives: DataFrame, folder: str) -> DataFrame:
    """One row per archive: its name and, for each field of ENTRY, an array sorted by URL key, time and page."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["archive"]:
                with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    run = sorted((index_entry(*member) for member in gzip_members(stream)), key=lambda entry: entry[:len(ORDER)])
                yield pd.DataFrame([[name, *map(list, zip(*run))]], columns=["archive", *ENTRY])
    # One archive a task, about: each takes a while.
    return archives.select("archive").repartition(archives.count() or 1).mapInPandas(read, RUN)


def merged(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """All items of sorted runs in order.

    A loser tree: each inner node keeps the run that lost there, so the next
    item costs one comparison per level on the way from its leaf to the top.
    """
    width = len(runs)
    heads = [next(run, None) for run in runs]
    beats = lambda a, b: heads[b] is None or (heads[a] is not None and (heads[a], a) < (heads[b], b))
    losers = [0] * width
    winners = [0] * width + list(range(width))
    for node in range(width - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if width > 1 else 0
    while width and heads[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        node = (best + width) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def merge_runs(runs: DataFrame) -> DataFrame:
    """One row per index entry with its archive and its global position (key_range, place)."""
    total = runs.agg(F.sum(F.size("page_id"))).first()[0] or 0
    keys = runs.select(F.explode(F.arrays_zip(*ORDER)).alias("key")).select("key.*")
    votes = [] if total <= RANGE_ENTRIES else sorted(
        tuple(row) for row in keys.where(F.xxhash64("page_id") % (RANGE_ENTRIES // VOTES) == 0).collect())
    splits = votes[VOTES::VOTES]
    fields = [name for name in ENTRY if name not in ORDER]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from bisect import bisect_left
        for batch in batches:
            for _, run in batch.iterrows():
                order = list(zip(*(run[name] for name in ORDER)))
                ends = [0, *(bisect_left(order, split) for split in splits), len(order)]
                rows = [[number, run["archive"], *(run[name][a:b] for name in ENTRY)]
                        for number, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
                yield pd.DataFrame(rows, columns=["key_range", "archive", *ENTRY])

    def merge(pieces: pd.DataFrame) -> pd.DataFrame:
        def entries(piece) -> Iterator[tuple]:
            # Only the order fields and the archive's name are ever compared: a page is in an archive once.
            return zip(*(piece[name] for name in ORDER), [piece["archive"]] * len(piece["page_id"]),
                       range(len(piece["page_id"])), *(piece[name] for name in fields))
        ordered = merged([entries(piece) for _, piece in pieces.iterrows()])
        out = pd.DataFrame(list(ordered), columns=[*ORDER, "archive", "_", *fields])
        return out.assign(key_range=pieces["key_range"].iat[0], place=np.arange(len(out)))[["key_range", "place", "archive", *ENTRY]]

    entry_schema = "key_range int, place long, archive string, " + ", ".join(f"{name} {kind}" for name, kind in ENTRY.items())
    return (runs.mapInPandas(cut, f"key_range int, {RUN}").groupBy("key_range").applyInPandas(merge, entry_schema)
            .withColumn("refers_to", F.col("refers_to").cast("long")))


def archive_index(spark: SparkSession, pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive the pages, read the archives back and return their merged index."""
    folder = folder or scratch_path(spark, "warc")
    archives = write_archives(pages, folder)
    return merge_runs(staged(read_runs(archives, folder), "index-runs"))
