"""Job registry, keyed by name. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from blotterlake.plans.bronze import archive, ingest, maintenance
from blotterlake.plans.economy import associations
from blotterlake.plans.enrichment import indicators
from blotterlake.plans.estimates import sampling, summaries
from blotterlake.plans.indicators import history, lookups
from blotterlake.plans.marts import publication, star, totals, trends
from blotterlake.plans.models import (
    forecasts,
    nowcast,
    offence_class,
    patrols,
    profiles,
)
from blotterlake.plans.monthly import releases, run
from blotterlake.plans.quality import columns, rows
from blotterlake.plans.repair import (
    gazetteer,
    jurisdictions,
    reports,
    spellings,
    values,
)
from blotterlake.plans.series import audits, grids
from blotterlake.plans.silver import rebuild, updates
from blotterlake.plans.spatial import grid, outliers, repeats
from blotterlake.streaming import occurrences, series

_ALL_JOBS = (
    ingest.bronze_first_load,
    ingest.bronze_monthly_refresh,
    ingest.bronze_load_plan,
    ingest.bronze_workbook_load,
    archive.bronze_archive_load,
    maintenance.bronze_sheet_backfill,
    maintenance.bronze_reload_by_file,
    maintenance.extract_csv_round_trip,
    lookups.indicator_lookups_build,
    history.series_response_records,
    history.indicator_refresh_replay,
    rebuild.silver_rebuild,
    rebuild.silver_from_archive,
    rebuild.silver_year_month_folders,
    updates.silver_incremental_refresh,
    updates.silver_upsert_reports,
    updates.silver_indicator_patch,
    run.monthly_run,
    run.monthly_rerun_new_columns,
    releases.monthly_release_history,
    rows.silver_key_violations,
    rows.report_number_gaps,
    rows.silver_quarantine,
    rows.repeated_row_removal,
    rows.release_diff,
    columns.cast_loss_audit,
    columns.column_profile_by_file,
    columns.archive_header_audit,
    columns.indicator_coverage,
    grids.series_daily_fill,
    grids.series_anchor_wide,
    grids.series_twelve_month_change,
    audits.series_duplicate_dates,
    audits.series_gap_audit,
    audits.series_revision_history,
    indicators.enrich_latest_known,
    indicators.enrich_local_series,
    indicators.enrich_point_in_time,
    values.lenient_value_recovery,
    values.coordinate_imputation,
    jurisdictions.jurisdiction_backfill,
    spellings.neighbourhood_spelling_map,
    spellings.street_near_matches,
    gazetteer.address_resolution,
    reports.reports_collapse,
    reports.double_registrations,
    totals.monthly_crime_mart,
    totals.police_hierarchy_totals,
    totals.top_streets_per_city,
    totals.rates_per_100k,
    totals.jurisdiction_flows,
    totals.offence_pairs,
    publication.publishable_counts,
    star.star_schema_load,
    trends.year_over_year_change,
    trends.rolling_daily_counts,
    trends.weekday_hour_profile,
    trends.reporting_delay_triangle,
    trends.weekly_spike_alerts,
    associations.indicator_lag_correlation,
    associations.city_panel_regression,
    associations.indicator_count_regression,
    outliers.coordinate_outliers,
    grid.grid_heat_map,
    grid.hotspot_zones,
    repeats.near_repeat_counts,
    repeats.near_repeat_chains,
    repeats.repeat_address_episodes,
    summaries.approx_distinct_reports,
    summaries.approx_delay_quantiles,
    summaries.approx_frequent_streets,
    sampling.stratified_audit_sample,
    offence_class.offence_class_model,
    forecasts.city_month_forecast,
    forecasts.cell_risk_model,
    nowcast.offence_count_nowcast,
    patrols.patrol_centres,
    profiles.neighbourhood_profiles,
    occurrences.stream_bronze_append,
    occurrences.stream_silver_enrich,
    occurrences.stream_daily_city_counts,
    occurrences.stream_distinct_offences,
    series.stream_series_upsert,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
