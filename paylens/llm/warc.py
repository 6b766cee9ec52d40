"""Web archives: pages as WARC files, and the captures of every URL in global order.

A page whose payload was archived before becomes a ``revisit`` record that
refers to the first one, the ``response``. Reading the archives gives capture
runs, each sorted by URL key and time. Ranges of keys are then merged, all runs
at once, by a loser tree, so that each range holds complete capture histories
and the ranges follow one another.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.staging import staged
from paylens.session import work_dir

LEAST_REVISIT_BYTES = 100
_CRLF = "\r\n"
_PAGE_URN = "urn:capture:"

CAPTURE_SCHEMA = ("url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
                  "payload_bytes long, payload_digest string, file string, offset long")


def first_captures(pages: DataFrame, spark: SparkSession) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of every page that repeats an earlier payload.

    The earliest page of each payload is found by partial aggregation, so a
    payload that a large share of all pages has is no burden for one task.
    """
    digests = pages.select("page_id", "digest").where(F.octet_length("html") >= LEAST_REVISIT_BYTES)
    repeated = staged(spark, digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last").drop("last"), "warc-repeated")
    return digests.join(repeated, "digest").where("page_id > refers_to").distinct()


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value. Control characters cannot end the line."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\x00-\x20\x7f]", "%20"),
                               F.lit(_CRLF)), F.lit(""))


def records(pages: DataFrame) -> DataFrame:
    """One WARC record per page as text; ``refers_to`` is null for responses."""
    revisit = F.col("refers_to").isNotNull()
    size = F.octet_length("html")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "),
                    size, F.lit(_CRLF * 2))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    return pages.select(F.concat(
        F.lit(f"WARC/1.1{_CRLF}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit(f"<{_PAGE_URN}"), "page_id", F.lit(">"))),
        _header("WARC-Target-URI", F.col("url")), _header("WARC-Date", F.col("captured_at")),
        _header("WARC-Refers-To", F.concat(F.lit(f"<{_PAGE_URN}"), "refers_to", F.lit(">"))),
        _header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.lit(f"Content-Type: application/http;msgtype=response{_CRLF}Content-Length: "), F.octet_length(block),
        F.lit(_CRLF * 2), block).alias("record"))


def write_archives(spark: SparkSession, pages: DataFrame, path: str, records_per_file: int = 5_000) -> None:
    """Archive ``page_id``, ``url``, ``html`` and ``captured_at`` as gzipped WARC files; null html is empty.

    Spark's text writer ends every record with the two blank lines of the format
    and commits each file once, also when a task is repeated.
    """
    pages = pages.withColumn("html", F.coalesce("html", F.lit(""))).withColumn("digest", F.sha2("html", 256))
    known = first_captures(pages, spark)
    records(pages.join(known, ["page_id", "digest"], "left")).write.option("lineSep", _CRLF * 2).option(
        "compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def _url_key(url: str) -> str:
    """The host's parts from the top domain down, then the rest: pages of one site sort together."""
    host, rest = re.match(r"(?:[^:/?#]*://)?([^/?#]*)(.*)", url, re.DOTALL).groups()
    return f"{','.join(reversed(host.lower().split('.')))}){rest}"


def parse_records(archive: bytes, file: str) -> Iterator[tuple]:
    """The captures of one archive in ``CAPTURE_SCHEMA``; digests of payloads are computed from their bytes."""
    start = 0
    while start < len(archive):
        body = archive.index(b"\r\n\r\n", start) + 4
        headers = dict(line.split(": ", 1) for line in archive[start:body - 4].decode().split(_CRLF)[1:])
        end = body + int(headers["Content-Length"])
        payload = archive.index(b"\r\n\r\n", body) + 4
        digest, size = headers["WARC-Payload-Digest"].removeprefix("sha256:"), end - payload
        if headers["WARC-Type"] == "revisit":
            size = int(re.search(rb"Content-Length: (\d+)", archive[body:payload])[1])
        elif (found := hashlib.sha256(memoryview(archive)[payload:end]).hexdigest()) != digest:
            raise ValueError(f"{file}: the record at {start} has digest {found}, not {digest}")
        page, first = (int(headers[name][len(_PAGE_URN) + 1:-1]) if name in headers else None
                       for name in ("WARC-Record-ID", "WARC-Refers-To"))
        url = headers.get("WARC-Target-URI")
        yield (_url_key(url or ""), headers.get("WARC-Date", ""), page, url, headers["WARC-Type"], first, size, digest, file, start)
        start = end + 4


def _batch(captures: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = [field.split()[0] for field in CAPTURE_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in captures], kind) for i, kind in enumerate(types)], names)


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The captures of every archive under ``path``; each file is a run sorted by URL key, time and page."""
    def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                captures = sorted(parse_records(gzip.decompress(content.as_py()), file.as_py()), key=lambda row: row[:3])
                if captures:
                    yield _batch(captures)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(sorted_runs, CAPTURE_SCHEMA)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs by a loser tree: each next row costs one comparison per level.

    Inner nodes hold the loser of their match and node 0 the winner of all. Rows
    compare by their first three fields; of equal ones the earlier run goes first.
    """
    heads = [iter(run) for run in runs]
    rows = [next(head, None) for head in heads]
    key = lambda run: (rows[run] is None, rows[run][:3] if rows[run] else (), run)
    k = len(runs)
    losers = [-1] * max(k, 1)
    for run in range(k):
        node, winner = (run + k) // 2, run
        while node > 0 and losers[node] >= 0:
            if key(losers[node]) < key(winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[node] = winner
    while k and rows[losers[0]] is not None:
        winner = losers[0]
        yield rows[winner]
        rows[winner] = next(heads[winner], None)
        node = (winner + k) // 2
        while node > 0:
            if key(losers[node]) < key(winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[0] = winner


def capture_histories(runs: DataFrame) -> DataFrame:
    """All captures ordered by URL key, time and page, from the first partition to the last.

    A range of keys and times holds a bounded share of all captures, even if one
    URL has most of them. What a range gets from a run is still sorted, so the
    range's task only merges.
    """
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: list[list[tuple]] = []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if pieces and pieces[-1][-1][:3] <= row[:3]:
                    pieces[-1].append(row)
                else:
                    pieces.append([row])
        block: list[tuple] = []
        for row in merge_runs(pieces):
            block.append(row)
            if len(block) == 10_000:
                yield _batch(block)
                block = []
        if block:
            yield _batch(block)

    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merged, CAPTURE_SCHEMA)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page and return what the archives hold, in the order of the capture histories.

    The table has no capture times; the page number, as seconds, stands for the
    order of crawling. A null page text is an empty payload, and payloads under
    ``LEAST_REVISIT_BYTES`` are always stored in full.
    """
    path = f"{work_dir(spark, 'warc')}/archives"
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select(
        "page_id", "url", "html", F.date_format(F.timestamp_seconds("page_id"), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured_at"))
    write_archives(spark, pages, path)
    runs = staged(spark, read_runs(spark, path), "capture-runs")
    return capture_histories(runs).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                          "url_key", "captured_at", "file", "offset")
