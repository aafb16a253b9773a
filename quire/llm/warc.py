"""Web archives: writing pages as WARC records and reading them back in bounded pieces.

Archives are text files that any file system of Spark can hold.  A long payload
is written as several segments, as the WARC standard provides ("continuation"
records), so no record exceeds ``SEGMENT`` characters.  The reader returns one
row per record identifier and segment number; digests of whole payloads are
carried along over these rows, so no task holds a whole long payload.

Segments are also cut after every "WARC/", as a version line that starts a record
could otherwise arise from a payload's text and the line end behind it, and in
addresses it is escaped.  The line then stands nowhere but at the start of records,
and Spark can split archives there.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.stored import stored

VERSION = "WARC/1.1\r\n"
SEGMENT = 1 << 20
FREQUENT = 2000
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def segments(payload: Column, size: int) -> Column:
    """Pieces of a payload of at most ``size`` characters, "WARC/" standing at their ends only."""
    pieces = F.split(payload, "(?<=WARC/)", -1)
    return F.flatten(
        F.transform(
            pieces,
            lambda p: F.transform(
                F.sequence(F.lit(0), F.greatest(F.ceil(F.length(p) / size) - 1, F.lit(0)).cast("int")),
                lambda i: F.substring(p, i * size + 1, F.lit(size)),
            ),
        )
    )


def with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Adds ``payload, digest`` and, where an earlier page has the same payload, its id as ``original``.

    Payloads that more than 1 in ``FREQUENT`` of all copies have, such as a site's
    error page, are fewer than that, so their originals are broadcast and
    their copies spread over the tasks.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    copied = (
        rows.where(F.octet_length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    copied = stored(copied, "copied-payloads")
    frequent = F.col("n") * FREQUENT > (copied.agg(F.sum("n")).first()[0] or 0)
    hot = copied.where(frequent).select("digest", F.col("original").alias("hot"))
    rare = copied.where(~frequent).select(F.col("digest").alias("key"), "original")
    # Keys with a blank match no digest.
    spread = F.concat_ws(" ", F.lit(""), F.monotonically_increasing_id())
    rows = rows.join(F.broadcast(hot), "digest", "left").withColumn("key", F.when(F.col("hot").isNull(), F.col("digest")).otherwise(spread))
    original = F.coalesce("hot", "original")
    found = rows.join(rare, "key", "left").withColumn("original", F.when(original < F.col("page_id"), original))
    return found.drop("key", "hot")


def page_uri(page_id: Column, *more: Column) -> Column:
    """``<urn:page:5>`` for a page, with ``more`` parts for one of its records; a page without an id has an empty one."""
    return F.concat(F.lit("<urn:page:"), F.concat_ws(":", F.coalesce(page_id.cast("string"), F.lit("")), *more), F.lit(">"))


def write_archive(pages: DataFrame, path: str, min_bytes: int = 100, segment: int = SEGMENT) -> None:
    """Write every page (``page_id, url, html``) as a WARC record to new files at ``path``.

    A null html is an empty payload.  Of equal payloads of at least
    ``min_bytes`` that of the smallest ``page_id`` is a response, the others
    are revisits of it without a payload of their own; shorter ones are all
    responses.  Other columns are ignored.  Each row has a record identifier
    of its own, also where a page stands twice; a revisit refers to the page
    of its response, whose record has the same payload digest.
    """
    rows = with_originals(pages, min_bytes).withColumn("record", F.monotonically_increasing_id().cast("string"))
    own = F.when(F.col("original").isNull(), segments(F.col("payload"), segment)).otherwise(F.array(F.lit("")))
    parts = rows.select("page_id", "record", "url", "digest", "original", F.size(own).alias("n"), F.posexplode(own).alias("i", "part"))
    first = F.col("i") == 0
    block = F.concat(F.when(first, F.lit(HTTP_HEAD)).otherwise(F.lit("")), F.col("part"))
    kind = (
        F.when(F.col("original").isNotNull(), "revisit").when(first, "response").otherwise("continuation")
    )
    # Control characters and blanks in an address would break the header.
    uri = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7f]", "%20")
    uri = F.replace(uri, F.lit("WARC/"), F.lit("%57ARC/"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    some = lambda condition, value: F.when(condition, value).otherwise(F.lit(""))
    segmented = F.col("n") > 1
    record = F.concat(
        F.lit(VERSION),
        line("WARC-Type", kind),
        line("WARC-Record-ID", F.when(first, page_uri(F.col("page_id"), F.col("record"))).otherwise(
            page_uri(F.col("page_id"), F.col("record"), F.col("i").cast("string"))
        )),
        line("WARC-Date", F.lit("1970-01-01T00:00:00Z")),
        line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        some(F.col("original").isNotNull(), line("WARC-Refers-To", page_uri(F.col("original")))),
        some(segmented, line("WARC-Segment-Number", (F.col("i") + 1).cast("string"))),
        some(segmented & ~first, line("WARC-Segment-Origin-ID", page_uri(F.col("page_id"), F.col("record")))),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
        F.lit("\r\n\r"),
    )
    # The line separator of the text writer completes the blank lines after each record.
    parts.select(record.alias("value")).write.option("lineSep", "\n").option("compression", "gzip").text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``page_id, record, segment, record_type, refers_to, declared, payload`` of the archives at ``path``.

    ``record`` tells the records apart and ``segment`` counts from 1 in each;
    only the first has the record's type and reference.  ``declared`` is the
    digest of the whole payload as the archive states it.
    """
    rows = spark.read.option("lineSep", VERSION).text(path).where(F.length("value") > 0)
    head = F.substring_index("value", "\r\n\r\n", 1)
    rows = rows.select(head.alias("head"), F.expr("substr(value, length(substring_index(value, '\\r\\n\\r\\n', 1)) + 5)").alias("block"))
    field = lambda name: F.nullif(F.regexp_extract("head", rf"(?m)^{name}: ([^\r\n]*)", 1), F.lit(""))
    number = lambda uri: F.regexp_extract(uri, r"^<urn:page:(-?\d+)", 1).try_cast("long")
    length = field("Content-Length").cast("long")
    first = field("WARC-Type") != "continuation"
    # Each record ends with two line ends, which are not part of its block.
    body = F.expr("substr(block, 1, length(block) - 4)")
    text = F.when(first, F.expr(f"substr(block, {len(HTTP_HEAD) + 1}, length(block) - {len(HTTP_HEAD) + 4})")).otherwise(body)
    return rows.select(
        number(field("WARC-Record-ID")).alias("page_id"),
        F.regexp_extract(field("WARC-Record-ID"), r"^<urn:page:-?\d*:(\d+)", 1).cast("long").alias("record"),
        F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1)).alias("segment"),
        F.when(first, field("WARC-Type")).alias("record_type"),
        F.when(first, number(F.coalesce(field("WARC-Refers-To"), F.lit("")))).alias("refers_to"),
        F.regexp_extract(field("WARC-Payload-Digest"), r"^sha256:(\w+)", 1).alias("declared"),
        F.when(F.octet_length(body) == length, text)
        .otherwise(F.raise_error(F.concat(F.lit("damaged record: "), F.col("head"))))
        .alias("payload"),
    )


def payload_digests(segments: DataFrame) -> DataFrame:
    """``page_id, record_type, refers_to, declared, payload_bytes, payload_digest`` of every record.

    The segments of a record follow one another; length and SHA-256 digest are carried from one to the next.
    """

    def digest(batches):
        current, state, size, head = None, None, 0, ()
        done: list[tuple] = []
        for batch in batches:
            columns = [batch.column(i) for i in range(7)]
            for i in range(batch.num_rows):
                record = columns[0][i].as_py()
                if record != current or state is None:
                    if state is not None:
                        done.append((*head, size, state.hexdigest()))
                    current, state, size = record, hashlib.sha256(), 0
                    head = tuple(columns[k][i].as_py() for k in range(2, 6))
                piece = columns[6][i].as_buffer()
                state.update(piece)
                size += piece.size
            yield from rows(done)
            done.clear()
        if state is not None:
            yield from rows([(*head, size, state.hexdigest())])

    names = ["page_id", "record_type", "refers_to", "declared", "payload_bytes", "payload_digest"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()]

    def rows(found):
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names)

    ordered = (
        segments.withColumn("payload", F.encode("payload", "UTF-8"))
        .select("record", "segment", "page_id", "record_type", "refers_to", "declared", "payload")
        .repartition("record")
        .sortWithinPartitions("record", "segment")
    )
    schema = "page_id long, record_type string, refers_to long, declared string, payload_bytes long, payload_digest string"
    return ordered.mapInArrow(digest, schema)


def restored(spark: SparkSession, path: str) -> DataFrame:
    """Every record at ``path`` with its full payload's length and digest; revisits take those of their response."""
    records = stored(payload_digests(read_archive(spark, path)), "archived-pages")
    revisit = F.col("record_type").eqNullSafe("revisit")
    responses = records.where(~revisit).drop("declared")
    # A page that stands twice has several responses; the digest tells which one is meant.
    source = responses.select(
        F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("declared"), "payload_bytes", "payload_digest"
    ).distinct()
    revisits = records.where(revisit).drop("payload_bytes", "payload_digest").join(source, ["refers_to", "declared"], "left")
    return responses.unionByName(revisits.drop("declared"))
