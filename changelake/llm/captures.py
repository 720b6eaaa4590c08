"""Web archives made from the pages table, and the captures read back from them.

The table holds only addresses and pages. Each gets the request and metadata records that a
crawler writes beside a response. Rows are told apart by their place in the table, so that
repeated ones stay; of those with a long payload one is the response and the others revisit it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm import warc
from changelake.llm.queries import table
from changelake.workspace import new_run_dir


def _name(kind: str, page: str) -> Column:
    """Identifier of a record, from the page's id and the place of its row."""
    return F.concat(F.lit(f"<urn:page:{kind}:"), F.coalesce(F.col(f"{page}.id").cast("string"), F.lit("")), F.lit(":"),
                    F.col(f"{page}.row").cast("string"), F.lit(">"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page as a capture of three records, read the archives and assemble the captures."""
    own = F.struct(F.col("page_id").alias("id"), F.monotonically_increasing_id().alias("row"))
    pages = warc.mark_revisits(table(spark, data_dir, "pages").withColumn("page", own), "page", "html")
    is_response = F.col("first_key").isNull()
    response = warc.record(
        F.when(is_response, "response").otherwise("revisit"), _name("response", "page"),
        F.lit(f"{warc.HTTP}; msgtype=response"),
        warc.http_response(F.col("html"), F.col("payload_bytes"), is_response),
        WARC_Target_URI=F.col("url"), WARC_Payload_Digest=F.concat(F.lit("sha1:"), "payload_digest"),
        WARC_Refers_To=_name("response", "first_key"),
        WARC_Profile=F.when(~is_response, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    request = warc.record(
        F.lit("request"), _name("request", "page"), F.lit(f"{warc.HTTP}; msgtype=request"),
        F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n")),
        WARC_Target_URI=F.col("url"), WARC_Concurrent_To=_name("response", "page"))
    metadata = warc.record(
        F.lit("metadata"), _name("metadata", "page"), F.lit("application/warc-fields"),
        F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit("\r\n")),
        WARC_Target_URI=F.col("url"), WARC_Concurrent_To=_name("response", "page"))
    path = new_run_dir(spark, "archives")
    warc.write_archives(pages.select(F.explode(F.array(request, response, metadata))), path)

    records = warc.read_archives(spark, path)
    page_id = F.regexp_extract(F.col("payload").cast("string"), r"page-id: (-?\d+)", 1)
    slim = records.withColumn("page_id", F.when(F.col("record_type") == "metadata", page_id)).drop("payload")
    return warc.assemble(slim).select(
        F.get("metadata", F.lit(0)).page_id.try_cast("long").alias("page_id"),
        "capture.payload_bytes", "capture.payload_digest", "capture.record_type",
        F.regexp_extract("capture.refers_to", r":(-?\d+):\d+>$", 1).try_cast("long").alias("refers_to"),
        F.col("capture.target_uri").alias("url"), F.size("requests").alias("n_requests"))
