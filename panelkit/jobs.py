"""Re-export all jobs in a single namespace: ``from panelkit import jobs``."""

from panelkit.models.clusters import state_profile_clusters
from panelkit.models.column_roles import column_role_model
from panelkit.models.enrolment import enrolment_forecast
from panelkit.models.imputation import death_count_imputation
from panelkit.models.male_share import male_share_model
from panelkit.models.mortality import age_adjusted_mortality
from panelkit.models.projection import cohort_population_projection
from panelkit.plans.exports import cube_csv_round_trip, ordered_population_export
from panelkit.plans.file_checks import (
    count_column_detection,
    count_rule_conflicts,
    delivery_overlaps,
    delivery_validation,
    file_column_types,
    file_records,
    file_transcoding,
    year_column_detection,
)
from panelkit.plans.indicators import (
    age_structure,
    cohort_enrolment,
    district_vital_rates,
    ethnicity_panel,
    panel_rollup,
    sex_gap_indicators,
)
from panelkit.plans.labels import (
    alias_chain_resolution,
    alias_suggestions,
    sex_label_map,
    state_coverage,
    state_label_map,
)
from panelkit.plans.panel_checks import (
    dropped_rows_report,
    grid_coverage,
    missing_population_keys,
    overcount_reconciliation,
    panel_quality_summary,
    panel_version_diff,
    year_gaps,
)
from panelkit.plans.panels import (
    complete_panel,
    complete_panel_unsplit,
    corrected_panel,
    panel_diagnostics,
    student_panel,
)
from panelkit.plans.publishing import dashboard_star_schema, small_count_suppression
from panelkit.plans.repairs import (
    cube_rebuild,
    five_year_age_panel,
    missing_cell_recovery,
    population_interpolation,
    raked_population,
    renamed_state_linkage,
)
from panelkit.plans.revisions import (
    revised_rates_refresh,
    revision_history,
    revision_impact,
    revision_upsert,
    vital_rates_as_of,
)
from panelkit.plans.source_checks import (
    approx_distinct_keys,
    cube_row_validation,
    national_student_check,
    repeated_cells,
    source_profile,
    subtotal_mismatches,
)
from panelkit.plans.splits import (
    allocation_modes,
    both_totals_split,
    district_student_allocation,
    sex_weights,
    split_backtest,
)
from panelkit.plans.staged import (
    clean_population,
    merge_vital_events,
    staged_panel,
    staged_source_sums,
)
from panelkit.plans.totals import (
    corrected_vital_rates,
    merge_fanout,
    population_totals,
    rates_from_stored_totals,
    vital_rates,
)
from panelkit.plans.trends import (
    approx_rate_quantiles,
    growth_components,
    rate_outliers,
    rate_trend_forecast,
    rolling_vital_rates,
    top_states_by_rate,
)
from panelkit.plans.vetted_panels import (
    audited_panel_release,
    deduplicated_panel,
    release_changes,
)
from panelkit.streaming.cubes import (
    stream_birth_allocation,
    stream_clean_population,
    stream_natural_increase,
)
from panelkit.streaming.delivered_rates import stream_delivered_rates
from panelkit.streaming.feeds import (
    stream_delivery_register,
    stream_latest_revisions,
    stream_revision_activity,
)

__all__ = [
    "age_adjusted_mortality",
    "age_structure",
    "alias_chain_resolution",
    "alias_suggestions",
    "allocation_modes",
    "approx_distinct_keys",
    "approx_rate_quantiles",
    "audited_panel_release",
    "both_totals_split",
    "clean_population",
    "cohort_enrolment",
    "cohort_population_projection",
    "column_role_model",
    "complete_panel",
    "complete_panel_unsplit",
    "corrected_panel",
    "corrected_vital_rates",
    "count_column_detection",
    "count_rule_conflicts",
    "cube_csv_round_trip",
    "cube_rebuild",
    "cube_row_validation",
    "dashboard_star_schema",
    "death_count_imputation",
    "deduplicated_panel",
    "delivery_overlaps",
    "delivery_validation",
    "district_student_allocation",
    "district_vital_rates",
    "dropped_rows_report",
    "enrolment_forecast",
    "ethnicity_panel",
    "file_column_types",
    "file_records",
    "file_transcoding",
    "five_year_age_panel",
    "grid_coverage",
    "growth_components",
    "male_share_model",
    "merge_fanout",
    "merge_vital_events",
    "missing_cell_recovery",
    "missing_population_keys",
    "national_student_check",
    "ordered_population_export",
    "overcount_reconciliation",
    "panel_diagnostics",
    "panel_quality_summary",
    "panel_rollup",
    "panel_version_diff",
    "population_interpolation",
    "population_totals",
    "raked_population",
    "rate_outliers",
    "rate_trend_forecast",
    "rates_from_stored_totals",
    "release_changes",
    "renamed_state_linkage",
    "repeated_cells",
    "revised_rates_refresh",
    "revision_history",
    "revision_impact",
    "revision_upsert",
    "rolling_vital_rates",
    "sex_gap_indicators",
    "sex_label_map",
    "sex_weights",
    "small_count_suppression",
    "source_profile",
    "split_backtest",
    "staged_panel",
    "staged_source_sums",
    "state_coverage",
    "state_label_map",
    "state_profile_clusters",
    "stream_birth_allocation",
    "stream_clean_population",
    "stream_delivered_rates",
    "stream_delivery_register",
    "stream_latest_revisions",
    "stream_natural_increase",
    "stream_revision_activity",
    "student_panel",
    "subtotal_mismatches",
    "top_states_by_rate",
    "vital_rates",
    "vital_rates_as_of",
    "year_column_detection",
    "year_gaps",
]
