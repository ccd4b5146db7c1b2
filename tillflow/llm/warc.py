"""WARC archives of web pages: written, and read back record by record.

Pages are written as gzipped WARC files. A page whose content is already in the
archive becomes a revisit record, which names the first page and has no body.

Reading cannot trust the magic line that opens a record, because a page may
contain it. So every place with the magic line is a candidate, and its
Content-Length says where the next record begins. Starting from the beginning
of each file, pointer jumping (the second, fourth, eighth... successor of every
candidate) reaches all true records in few rounds; candidates that are never
reached stand inside a payload and are joined back to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tillflow.config import written


MAGIC = "WARC/1.0\r\n"
BLANK = "\r\n\r\n"


def _page_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_pages(pages: DataFrame, path: str, least_shared: int = 100, pages_per_file: int = 50_000) -> None:
    """Writes one record per row of (page_id, url, html) to a new folder.

    Of rows with equal html of at least ``least_shared`` UTF-8 bytes, those
    with the smallest page_id are responses and the others revisit it. A null
    html is an empty one; a null url or page_id leaves its header out.
    """
    html = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    html = html.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256)).withColumn("size", F.octet_length("html"))
    shared = written(html.where(F.col("size") >= least_shared).groupBy("digest")
                    .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
                    .where("copies > 1").drop("copies"), "shared-pages")
    known = html.join(shared, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    record = F.concat(
        F.lit(MAGIC), F.when(revisit, "WARC-Type: revisit\r\n").otherwise("WARC-Type: response\r\n"),
        header("WARC-Record-ID", _page_uri(F.col("page_id"))),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        header("WARC-Payload-Length", F.col("size").cast("string")),
        header("WARC-Refers-To", F.when(revisit, _page_uri(F.col("first")))),
        header("Content-Type", F.lit("text/html; charset=utf-8")),
        F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("size")).cast("string"), F.lit(BLANK),
        F.when(revisit, "").otherwise(F.col("html")))
    (known.select(record.alias("value")).write.option("lineSep", BLANK).option("compression", "gzip")
     .option("maxRecordsPerFile", pages_per_file).text(path))


def _with_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to (file, piece) the byte at which the piece's magic line begins,
    and the number of bytes before the blank line that ends its header (-1
    without one). The pieces of a file arrive in order."""
    file, at = None, 0
    for batch in batches:
        names = batch.column(0).to_pylist()
        sizes = pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64) + len(MAGIC)
        offsets = []
        for name, size in zip(names, sizes.tolist()):
            if name != file:
                file, at = name, -len(MAGIC)
            offsets.append(at)
            at += size
        head = pc.find_substring(batch.column(1), BLANK)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(offsets, pa.int64()), head, batch.column(1)],
                                         ["file", "offset", "head_size", "piece"])


def _reached(records: DataFrame) -> DataFrame:
    """The (file, offset) rows that successive ``next`` offsets lead to from
    the beginning of each file."""
    jumps = records.select("file", "offset", "next")
    reached = records.where(F.col("offset") == 0).select("file", "offset")
    while True:
        found = written(reached.join(jumps, ["file", "offset"]).select("file", F.col("next").alias("offset"))
                       .join(records.select("file", "offset"), ["file", "offset"], "left_semi"), "warc-reached")
        if found.isEmpty():
            return reached
        reached = reached.unionByName(found)
        after = jumps.select("file", F.col("offset").alias("next"), F.col("next").alias("then"))
        jumps = written(jumps.join(after, ["file", "next"]).select("file", "offset", F.col("then").alias("next")), "warc-jumps")


def _header(head: Column, name: str) -> Column:
    """Value of a header line; null where it is missing."""
    value = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, offset, head, payload) of every record of the gzipped WARC files
    in ``path``: header lines as text, payload as bytes.

    A file is read by one task, as gzip cannot be split; the chain ends at a
    record whose successor is missing, as in a file that was cut off.
    """
    lines = spark.read.option("lineSep", MAGIC).text(path)
    split = F.when(F.col("_metadata.file_block_start") > 0, F.raise_error(F.lit("WARC files must be gzipped"))).otherwise(F.col("value"))
    pieces = (lines.select(F.col("_metadata.file_path").alias("file"), split.cast("binary").alias("piece"))
              .mapInArrow(_with_offsets, "file string, offset bigint, head_size int, piece binary").where(F.col("offset") >= 0))
    head = F.substring("piece", F.lit(1), F.greatest("head_size", F.lit(0))).cast("string")
    parsed = pieces.withColumn("body", F.col("head_size") + len(BLANK) + 1).withColumn("head", head)
    parsed = parsed.withColumn("length", F.expr("try_cast(regexp_extract(head, '(?im)^Content-Length:[ \\\\t]*([0-9]+)', 1) AS BIGINT)"))
    ends = F.col("body") - 1 + F.col("length")  # within the piece
    candidates = written(parsed.select(
        "file", "offset", (F.col("offset") + len(MAGIC) + ends + len(BLANK)).alias("next"),
        (ends > F.octet_length("piece")).alias("goes_on")), "warc-candidates")
    true = _reached(candidates).withColumn("true", F.lit(True))
    # Pieces of payloads that hold the magic line, each with its record's offset.
    marked = candidates.join(true, ["file", "offset"], "left").where(F.col("true").isNull() | F.col("goes_on"))
    owner = F.last(F.when(F.col("true"), F.col("offset")), ignorenulls=True).over(Window.partitionBy("file").orderBy("offset"))
    torn = written(marked.select("file", "offset", owner.alias("owner")), "warc-torn")
    whole = parsed.join(torn, ["file", "offset"], "left_anti")
    parts = F.array_sort(F.collect_list(F.struct("offset", "piece", "head", "body", "length")))
    rejoined = (parsed.join(torn.where(F.col("owner").isNotNull()), ["file", "offset"])
                .groupBy("file", F.col("owner").alias("offset")).agg(parts.alias("parts")))
    text = F.aggregate(F.slice("parts", 2, F.size("parts")), F.col("parts")[0]["piece"],
                       lambda done, part: F.concat(done, F.lit(MAGIC).cast("binary"), part["piece"]))
    rejoined = rejoined.select("file", "offset", text.alias("piece"), *(F.col("parts")[0][c].alias(c) for c in ("body", "head", "length")))
    payload = F.substring("piece", F.col("body"), F.col("length").cast("int"))
    return (whole.select(rejoined.columns).unionByName(rejoined)
            .select("file", "offset", "head", payload.alias("payload")))


def page_records(records: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of
    records written by ``write_pages``. Size and digest are taken from the
    payload read; a revisit, which has none, states those of its content."""
    head = F.col("head")
    revisit = _header(head, "WARC-Type") == "revisit"

    def page(name: str) -> Column:
        return F.regexp_extract(_header(head, name), "<urn:page:(.*)>", 1).cast("bigint")
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(revisit, _header(head, "WARC-Payload-Length").cast("bigint")).otherwise(F.octet_length("payload").cast("bigint")).alias("payload_bytes"),
        F.when(revisit, F.substring(_header(head, "WARC-Payload-Digest"), 8, 64)).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        _header(head, "WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"))
