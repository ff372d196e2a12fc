"""Saved replies of the article search service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_SIZE = 500

_REPLY_SCHEMA = "Count string, _corrupt_record string"


def _readable(xml):
    parsed = F.from_xml(xml, _REPLY_SCHEMA,
                        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    return parsed["_corrupt_record"].isNull()


def search_hit_ids(responses: DataFrame) -> DataFrame:
    """One row per listed article id, in document order; errors and empty lists give none."""
    ok = responses.where(_readable(F.col("xml")))
    ids = F.xpath(F.col("xml"), F.lit("/eSearchResult/IdList/Id/text()"))
    return (ok.select("response_id", "term", F.posexplode(ids).alias("position", "id"))
            .select("response_id", "term", F.col("position").cast("int").alias("position"),
                    F.col("id").try_cast("bigint").alias("pmid"))
            .where(F.col("pmid").isNotNull()))


def search_pages(responses: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """One row per page start below the hit count; zero counts and errors give none."""
    ok = responses.where(_readable(F.col("xml")))
    count = F.xpath_string(F.col("xml"), F.lit("/eSearchResult/Count")).try_cast("bigint")
    planned = ok.select("response_id", "term", count.alias("count"),
                        F.xpath_string(F.col("xml"), F.lit("/eSearchResult/WebEnv")).alias("web_env"),
                        F.xpath_string(F.col("xml"), F.lit("/eSearchResult/QueryKey")).alias("query_key"))
    planned = planned.where(F.col("count") > 0)
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("count") - 1, F.lit(size).cast("bigint"))
    return planned.select("response_id", "term", "count", "web_env", "query_key",
                          F.explode(starts).alias("start"))
