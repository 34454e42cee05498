"""Registry of the study's analyses, views and standalone jobs, used by the report and the CLI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gravida.analyses import (
    cohort,
    due_dates,
    enrolment,
    extracts,
    follow_up,
    glucose,
    infants,
    labs,
    medication,
    outcome_risks,
    pregnancy,
    recorded_changes,
    risk_factors,
    screen_accuracy,
    vitals,
)
from gravida.maintenance import (
    backfills,
    backups,
    cascade,
    changes,
    cleaning,
    corrections,
    guards,
    history,
    incremental,
    migration,
    partitioned,
    stored_results,
)
from gravida.models import adjusted_odds, risk_scores
from gravida.quality import constraints, keys, reconciliation, statistics
from gravida.session import map_concurrently
from gravida.sources.schemas import CHANGE_FEED, CLINICAL_TABLES
from gravida.sources.tables import Folders, locate_table, read_table
from gravida.streaming import audit, duplicate_guard, risk_flag, upsert

SHARED_VIEWS = (
    extracts.RESTRICTED_EXTRACT,
    glucose.HBA1C_PROGRESSION,
    glucose.HBA1C_UNIT_CONVERSION,
    guards.PROTECTED_VIEW,
    infants.BIRTH_OUTCOMES,
    labs.CALCIUM_TREND,
    pregnancy.EDD_METHOD_LABELS,
    pregnancy.GESTATIONAL_DAYS,
)

# Views that read the change feed, which the report does not depend on.
FEED_VIEWS = (recorded_changes.LATEST_CHANGES,)

# Analyses included in the study report. They read only the clinical tables and never modify them.
STUDY_QUESTIONS = (
    adjusted_odds.gdm_adjusted_odds,
    cohort.bmi_categories,
    cohort.bmi_profile,
    cohort.counselling_weight_change,
    cohort.ethnicity_age_counts,
    cohort.ethnicity_gdm_counts,
    cohort.gdm_prevalence_by_ethnicity,
    cohort.highest_bmi_v3,
    cohort.second_tallest,
    due_dates.conception_dates,
    due_dates.consecutive_edd_partners,
    due_dates.deliveries_by_month,
    due_dates.due_date_load,
    due_dates.edd_discrepancies,
    due_dates.follow_up_dates,
    due_dates.shared_edd,
    due_dates.weekend_edd,
    enrolment.admissions_by_month,
    enrolment.admissions_in_month,
    enrolment.busiest_signing_day,
    enrolment.latest_consent_forms,
    enrolment.signings_by_weekday,
    enrolment.signups_by_year,
    extracts.intake_json_fields,
    extracts.last_participant,
    extracts.odd_position_rows,
    extracts.participant_id_range,
    extracts.random_gdm_sample,
    extracts.random_high_risk_sample,
    extracts.restricted_extract,
    follow_up.participant_alert_list,
    follow_up.visit_change_summary,
    glucose.gdm_counts,
    glucose.hba1c_high_ogtt,
    glucose.hba1c_progression,
    glucose.hba1c_progression_summary,
    glucose.hba1c_unit_conversion,
    glucose.ogtt_screen,
    infants.apgar_recovery_order,
    infants.gdm_birth_outcomes,
    infants.infant_composite_score,
    infants.newborn_attention,
    keys.duplicate_participant_report,
    keys.missing_and_orphan_records,
    keys.participant_key_coverage,
    labs.abnormal_alt,
    labs.calcium_trend,
    labs.creatinine_stddev,
    labs.gdm_with_anemia,
    labs.hemoglobin_change_by_ethnicity,
    labs.kidney_marker_rise,
    labs.vitd_deficiency_liver_review,
    labs.vitd_drop,
    labs.vitd_gdm_correlation,
    labs.vitd_levels_by_gdm,
    medication.cumulative_insulin_share,
    medication.insulin_use_shares,
    medication.medication_initial_counts,
    medication.medication_letter_position,
    medication.medication_mix,
    outcome_risks.gdm_outcome_risks,
    partitioned.birth_weight_range_read,
    partitioned.ethnicity_layout_counts,
    pregnancy.caesarean_rate_by_gdm,
    pregnancy.caesarean_share,
    pregnancy.common_anesthesia,
    pregnancy.delivery_age_by_gdm,
    pregnancy.edd_method_labels,
    pregnancy.gestational_days,
    pregnancy.miscarriage_exposure,
    pregnancy.post_term_days,
    pregnancy.year_ethnicity_cohort,
    risk_factors.gdm_factor_correlations,
    risk_factors.gdm_own_and_family_history,
    risk_factors.gdm_risk_factor_shares,
    screen_accuracy.ogtt_best_thresholds,
    screen_accuracy.ogtt_threshold_accuracy,
    statistics.data_dictionary,
    statistics.table_statistics,
    vitals.arterial_pressure_distribution,
    vitals.arterial_pressure_per_visit,
    vitals.preeclampsia_crosstab,
    vitals.pulse_outliers,
)

OTHER_JOBS = (
    audit.stream_change_audit,
    backfills.high_risk_backfill,
    backfills.impute_age_birth_year,
    backfills.therapy_prediction_backfill,
    backups.documentation_session_backup,
    backups.infant_batch_load,
    cascade.cohort_delete_cascade,
    changes.bmi_change_history,
    changes.demographics_audit_log,
    changes.demographics_merge_changes,
    changes.demographics_net_changes,
    changes.enrol_with_serial_ids,
    cleaning.body_composition_dedup,
    cleaning.implausible_vitals_delete,
    cleaning.medication_fill_unknown,
    constraints.cohort_constraint_check,
    corrections.cohort_correction_script,
    due_dates.consecutive_edd_pairs,
    duplicate_guard.stream_duplicate_guard,
    extracts.participant_codes,
    extracts.participant_page,
    guards.duplicate_insert_check,
    guards.view_delete_guard,
    history.demographics_version_history,
    incremental.demographics_incremental_load,
    migration.demographics_schema_migration,
    partitioned.birth_weight_partition_load,
    partitioned.participant_bucket_layout,
    reconciliation.changes_of_unknown_participants,
    reconciliation.feed_id_reconciliation,
    reconciliation.unexplained_old_rows,
    recorded_changes.changes_before_refusals,
    recorded_changes.gdm_latest_changes,
    recorded_changes.medication_trail,
    recorded_changes.medications_tried,
    recorded_changes.view_edit_conflicts,
    risk_flag.stream_high_risk_flag,
    risk_scores.gdm_risk_scores,
    statistics.common_value_estimates,
    statistics.distinct_count_estimates,
    statistics.histogram_bound_estimates,
    stored_results.arterial_pressure_ranking,
    stored_results.decrementing_series,
    stored_results.gdm_patient_list_refresh,
    stored_results.participant_wide_record,
    upsert.stream_demographics_upsert,
)


def register_shared_views(spark: SparkSession, data_dir: Folders) -> None:
    """Register the study's shared views and table functions in this session."""
    map_concurrently(spark, lambda view: view.register(spark, data_dir), SHARED_VIEWS)


def run_sql(spark: SparkSession, data_dir: Folders, *, statement: str) -> DataFrame:
    """Run an ad hoc Spark SQL statement against the study's tables and views."""
    for name in (*CLINICAL_TABLES, CHANGE_FEED):
        read_table(spark, data_dir, name)
        locate_table(spark, data_dir, name).read(spark).createOrReplaceTempView(name)
    register_shared_views(spark, data_dir)
    for view in FEED_VIEWS:
        view.register(spark, data_dir)
    return spark.sql(statement)
