"""Web archives: writing pages as WARC records and reading them back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.llm.staging import Staging
from comarca.operators.joins import broadcast_if_small

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(column: str) -> Column:
    """SHA-1 of a column's bytes in base 32: five hex digits are four characters."""
    five = "int(conv(substring(hex, 1 + 5 * (i div 4), 5), 16, 10))"
    return F.expr(f"transform(array(sha1({column})), hex -> array_join(transform(sequence(0, 31), i -> "
                  f"substring('{_BASE32}', (shiftright({five}, 15 - 5 * (i % 4)) & 31) + 1, 1)), ''))[0]")


def write_archives(pages: DataFrame, path: str, staging: Staging, min_bytes: int = 0,
                   date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages(page_id, url, html)`` under ``path``.

    Of equal payloads of at least ``min_bytes`` bytes, the page with the largest
    id is stored as a response; the others are revisits that refer to it and
    hold no payload. A null payload is empty. Spark's text writer puts the two
    line breaks that end a record between records, so files are plain WARC.
    """
    known = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", base32_sha1("html"))
    copies = staging.save(known.filter(F.octet_length("html") >= min_bytes).groupBy("digest")
                          .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
                          .filter("n > 1").select("digest", "first"), "copies")
    told = known.join(broadcast_if_small(copies), "digest", "left").withColumn(
        "revisit", F.expr(f"first is not null and not page_id <=> first and octet_length(html) >= {min_bytes}"))
    size = F.octet_length("html").cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size,
                    F.lit(END))
    block = F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("html")))
    name = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    head = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), name, F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", "[\r\n]+", "")), F.lit("")),
        F.when(F.col("revisit"), F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(END))
    told.select(F.concat(head, block).alias("value")).write.option("lineSep", END).text(path)


def _reached(records: DataFrame, staging: Staging) -> DataFrame:
    """Records ``(file, at)`` on the chain of boundaries from their file's start.

    ``records`` holds every place ``at`` where a record may start and the place
    ``next`` where it would end. Stretches in which each candidate ends at the
    following one are followed at once; pointer jumping doubles the distance
    over the stretches in each round.
    """
    ordered = records.selectExpr("file", "at", "next", "lead(at) over (partition by file order by at) as following")
    targets = ordered.filter("next != following").selectExpr("file", "next as at", "true as landed").distinct()
    stretches = staging.save(
        ordered.join(broadcast_if_small(targets), ["file", "at"], "left")
        .selectExpr("*", "lag(next) over (partition by file order by at) as before")
        .selectExpr("file", "at", "next", "last(if(landed or not at <=> before, at, null), true) "
                    "over (partition by file order by at) as head"), "stretches")
    jumps = staging.save(stretches.groupBy("file", "head").agg(F.max_by("next", "at").alias("next")), "jumps")
    reached, count = staging.save(jumps.filter("head = 0").select("file", "head"), "reached"), 0
    while (now := reached.count()) > count:
        count = now
        ahead = reached.join(jumps, ["file", "head"]).selectExpr("file", "next as head")
        reached = staging.save(reached.union(ahead.join(jumps, ["file", "head"], "left_semi")).distinct(), "reached")
        far = jumps.selectExpr("file", "head as next", "next as further")
        jumps = staging.save(jumps.join(far, ["file", "next"], "left")
                             .selectExpr("file", "head", "coalesce(further, next) as next"), "jumps")
    return stretches.join(reached, ["file", "head"], "left_semi").select("file", "at")


def read_archives(spark: SparkSession, path: str, staging: Staging) -> DataFrame:
    """Records of uncompressed archives as ``(file, headers, block)``.

    Files are read in splits at every occurrence of the record mark, also of
    marks inside payloads. Each candidate names the place where its record would
    end; only candidates on the chain from the file's start are records, and the
    pieces of a payload that held marks are joined again.
    """
    mark = len(MAGIC)
    raw = staging.save(
        spark.read.option("lineSep", MAGIC).text(path)
        .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                F.monotonically_increasing_id().alias("n"), "value")
        .withColumn("size", F.octet_length("value") + mark), "pieces", compression="zstd")
    before = (raw.groupBy("file", "split").agg(F.sum("size").alias("size"))
              .selectExpr("file", "split", "sum(size) over (partition by file order by split) - size as base"))
    places = (raw.select("file", "split", "n", "size", F.substring_index("value", END, 1).alias("headers"))
              .join(broadcast_if_small(before), ["file", "split"])
              .withColumn("at", F.expr("base + sum(size) over (partition by file, split order by n) - size") - mark)
              .withColumn("length", F.regexp_extract("headers", r"(?i)(?:^|\n)Content-Length: *(\d+)", 1))
              .withColumn("next", F.expr(f"at + {mark + 8} + octet_length(headers) + try_cast(length as bigint)")))
    places = staging.save(places.select("file", "n", "at", "next"), "places")
    starts = _reached(places.filter("at >= 0").select("file", "at", "next"), staging)
    owned = (places.join(starts.withColumn("start", F.col("at")), ["file", "at"], "left")
             .selectExpr("file", "n", "at", "last(start, true) over (partition by file order by at) as start"))
    # Most records are one piece and stay where they are; only the others move.
    apart = staging.save(owned.selectExpr("n", "at", "start", "count(*) over (partition by file, start) as pieces")
                         .filter("start is null or pieces > 1").select("n", "at", "start"), "apart")
    single = raw.join(broadcast_if_small(apart.select("n")), "n", "left_anti").selectExpr("file", "value as record")
    joined = (raw.join(broadcast_if_small(apart.filter("start is not null")), "n")
              .groupBy("file", "start").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
              .select("file", F.array_join(F.col("parts.value"), MAGIC).alias("record")))
    headers = F.substring_index("record", END, 1)
    length = F.regexp_extract(headers, r"(?i)(?:^|\n)Content-Length: *(\d+)", 1).cast("int")
    return single.unionAll(joined).select("file", headers.alias("headers"), F.substring(
        F.col("record").cast("binary"), F.octet_length(headers) + 5, length).alias("block"))


def archived_pages(records: DataFrame) -> DataFrame:
    """What archive records say of each page: ``page_id``, ``payload_bytes``,
    ``payload_digest``, ``record_type`` and ``refers_to``.

    Size and digest are those of the full payload; a revisit's come from the
    response it refers to.
    """
    def field(name: str, value: str = r"([^\r\n]*)") -> Column:
        return F.regexp_extract("headers", rf"(?i)(?:^|\n){name}: *{value}", 1)

    page = "<urn:page:(-?[0-9]+)>"
    http = F.octet_length(F.substring_index(F.col("block").cast("string"), END, 1)) + len(END)
    told = records.select(
        F.nullif(field("WARC-Record-ID", page), F.lit("")).cast("long").alias("page_id"),
        F.nullif(field("WARC-Refers-To", page), F.lit("")).cast("long").alias("refers_to"),
        field("WARC-Type").alias("record_type"), field("WARC-Payload-Digest", "sha1:([A-Z2-7]+)").alias("stated"),
        F.substring("block", http + 1, F.octet_length("block")).alias("payload"))
    told = told.select("page_id", "refers_to", "record_type", "stated", F.octet_length("payload").alias("bytes"),
                       base32_sha1("payload").alias("digest"))
    answers = (told.filter("record_type = 'response'").groupBy(F.col("digest").alias("stated"))
               .agg(F.max("bytes").alias("full")))
    return told.join(answers, "stated", "left").selectExpr(
        "page_id", "bigint(if(record_type = 'response', bytes, full)) as payload_bytes",
        "if(record_type = 'response', digest, stated) as payload_digest", "record_type", "refers_to")
