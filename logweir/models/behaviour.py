"""Hourly device behaviour features, shared by the crawler classifier and the outlier model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.requests import COUNTED_METHODS, device_class, is_static
from logweir.operators.projection import with_computed
from logweir.operators.timeline import with_layer_time

# Files that only automated clients request.
CRAWLER_FILES = ("/robots.txt", "/sitemap.xml")
REFUSED_STATUSES = (400, 401, 403, 429)


def request_flags() -> dict[str, Column]:
    """Return the per-request boolean flag expressions, keyed by name."""
    request = F.col("request")
    method = F.col("method")
    status = F.col("status_code")
    return {
        "not_static": ~is_static(request),
        "with_query": request.contains("?"),
        "crawler_file": request.isin(*CRAWLER_FILES),
        "no_referrer": F.col("referer_present") != "Y",
        "post": method == "POST",
        "head": method == "HEAD",
        "odd_method": ~method.isin(*COUNTED_METHODS.values()),
        "not_found": status == 404,
        "refused": status.isin(*REFUSED_STATUSES),
        "crawler_agent": F.col("device_class") == "crawler",
        "no_agent": F.col("device_class") == "unknown",
    }


def aggregate_device_hours(curated_df: DataFrame) -> DataFrame:
    """Count ``requests`` and each request flag per client and ``hour``. Rows without a timestamp get a null hour."""
    requests_df = with_computed(
        with_layer_time(curated_df.dropna(subset="client_ip")),
        agent=F.lower("user_agent"),
    )
    return (
        requests_df.withColumn("device_class", device_class(F.col("agent")))
        .groupBy("client_ip", "hour")
        .agg(
            F.count("*").alias("requests"),
            *(F.count_if(flag).alias(name) for name, flag in request_flags().items()),
        )
    )
