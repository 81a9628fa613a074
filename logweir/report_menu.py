"""Registry of the reports, data quality checks and models that can be run on a lake by name."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.times import to_date
from logweir.models import clusters, forecast, outliers, routes
from logweir.operators import layers, parsing, row_ids
from logweir.quality import arrivals, copies, raw_layer
from logweir.reports import (
    clients,
    estimates,
    journeys,
    link_graph,
    referrers,
    statuses,
    traffic,
)
from logweir.settings import Settings
from logweir.sources.files import read_log_files
from logweir.sources.lake import Lake
from logweir.tables import (
    CLEANSED,
    CURATED,
    LANDED_MESSAGES,
    LAYERS,
    PER_DEVICE,
    RAW,
    RAW_REJECTS,
    Table,
)


@dataclass(frozen=True)
class ReportInputs:
    """Data sources for reports. The optional date range limits reads of the layer tables and the per-device table."""

    settings: Settings
    lake: Lake
    first_day: date | None = None
    last_day: date | None = None

    def table(self, table: Table) -> DataFrame:
        df = self.lake.read(table)
        if table in (*LAYERS, PER_DEVICE) and (self.first_day or self.last_day):
            log_date = (
                to_date(F.col("slot")) if table == PER_DEVICE else F.col("log_date")
            )
            df = df.filter(
                log_date.between(
                    str(self.first_day or date.min), str(self.last_day or date.max)
                )
            )
        return df

    def lines(self) -> DataFrame:
        return read_log_files(self.lake.spark, self.settings.require("log_folder"))

    def links(self) -> DataFrame:
        return link_graph.extract_links(
            self.table(RAW), self.settings.require("site_host")
        )


Report = Callable[[ReportInputs], DataFrame]


def _table_report(table: Table, transform: Callable[[DataFrame], DataFrame]) -> Report:
    return lambda inputs: transform(inputs.table(table))


REPORTS: dict[str, Report] = {
    # Traffic
    "traffic_rollup": _table_report(PER_DEVICE, traffic.roll_up),
    "utc_hourly_traffic": lambda inputs: traffic.count_utc_hours(inputs.lines()),
    "top_paths_per_day": _table_report(CURATED, traffic.rank_paths),
    "section_bandwidth": _table_report(CURATED, traffic.sum_bandwidth),
    "device_class_traffic": _table_report(CURATED, traffic.split_by_device_class),
    "hourly_traffic_anomalies": _table_report(CURATED, traffic.flag_unusual_hours),
    # Clients
    "top_clients_per_day": _table_report(PER_DEVICE, clients.rank_clients),
    "subnet_traffic": _table_report(PER_DEVICE, clients.group_by_subnet),
    "client_retention": _table_report(PER_DEVICE, clients.follow_cohorts),
    "client_profile": _table_report(CURATED, clients.profile_clients),
    "client_peak_rate": _table_report(CURATED, clients.find_peak_rates),
    "rolling_active_clients": _table_report(CURATED, clients.count_active_clients),
    "gateway_devices": lambda inputs: clients.summarize_proxy_traffic(inputs.lines()),
    # Status codes
    "client_method_status_counts": _table_report(
        CURATED, statuses.count_by_method_and_status
    ),
    "hourly_status_classes": _table_report(CURATED, statuses.count_status_classes),
    "server_error_episodes": _table_report(CURATED, statuses.find_error_episodes),
    "error_recovery": _table_report(CURATED, statuses.find_recoveries),
    # User journeys and links
    "client_sessions": _table_report(CURATED, journeys.cut_sessions),
    "page_transitions": _table_report(CURATED, journeys.count_moves),
    "daily_visit_funnel": _table_report(CURATED, journeys.count_funnel),
    "broken_links": _table_report(RAW, referrers.find_broken_links),
    "referrer_hosts": lambda inputs: referrers.count_outside_referrers(
        inputs.lines(), inputs.settings.require("site_host")
    ),
    "page_rank_by_referrer": lambda inputs: link_graph.page_rank(inputs.links()),
    "click_depth": lambda inputs: link_graph.shortest_paths_from(inputs.links()),
    # Approximate aggregates and models
    "approx_clients_per_hour": _table_report(CURATED, estimates.estimate_hours),
    "approx_weekly_reach": lambda inputs: estimates.update_reach(
        inputs.lake, inputs.table(CURATED)
    ),
    "approx_size_percentiles": _table_report(CURATED, estimates.estimate_sizes),
    "approx_heavy_requests": _table_report(RAW, estimates.estimate_heavy_requests),
    "client_behaviour_clusters": _table_report(PER_DEVICE, clusters.cluster_clients),
    "hourly_traffic_forecast": _table_report(CURATED, forecast.backtest_last_week),
    "unusual_device_hours": _table_report(CURATED, outliers.score_device_hours),
    "request_templates": _table_report(RAW, routes.report_routes),
    # Data quality
    "layer_reconciliation": _table_report(RAW, raw_layer.reconcile),
    "raw_column_profile": _table_report(RAW, raw_layer.profile_columns),
    "duplicate_groups": _table_report(RAW, raw_layer.find_duplicates),
    "cleanup_collisions": lambda inputs: raw_layer.find_collisions(inputs.lines()),
    "topic_offset_audit": _table_report(LANDED_MESSAGES, arrivals.audit_offsets),
    "topic_delivery_lag": _table_report(LANDED_MESSAGES, arrivals.measure_lag),
    "log_file_audit": lambda inputs: arrivals.audit_files(inputs.lines()),
    "layer_copies_audit": lambda inputs: copies.audit_copies(inputs.lake),
    "union_file_and_topic_lines": lambda inputs: arrivals.count_lines_by_source(
        inputs.lines(), inputs.table(LANDED_MESSAGES)
    ),
    # Row-level views
    "parse_access_log": lambda inputs: parsing.parse_lines(inputs.lines()),
    "cleansed_rejects": lambda inputs: inputs.table(RAW_REJECTS),
    "dense_row_ids": _table_report(CURATED, row_ids.number_by_time),
    "fill_missing_for_display": _table_report(CLEANSED, layers.mark_missing),
}
