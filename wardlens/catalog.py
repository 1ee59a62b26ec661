"""Registry of all jobs by area and by name, used by the CLI and schedulers."""

from __future__ import annotations

from wardlens.plans.analysis.admissions import (
    approx_billing_quartiles,
    billing_box_by_admission_type,
    billing_histogram,
    billing_summary_stats,
    monthly_admissions_trend,
    stay_length_box_by_condition,
    stay_length_by_condition,
)
from wardlens.plans.analysis.emergency import (
    er_urban_rural_welch_test,
    er_wait_by_urgency,
    er_wait_density_by_urgency,
    er_wait_summary_stats,
)
from wardlens.plans.analysis.profiles import (
    approx_column_cardinality,
    clean_value_counts,
    raw_column_profile,
    raw_table_preview,
    raw_value_counts,
)
from wardlens.plans.analysis.wait_series import (
    hip_wait_change,
    hip_wait_pivot,
    national_wait_forecast,
    national_wait_slopes,
    provincial_wait_forecasts,
    provincial_wait_series,
    stored_forecast_outlook,
    wait_forecast_backtest,
    wait_trend_changepoints,
)
from wardlens.plans.er_wait.features import (
    er_leakage_check,
    er_wait_error_metrics,
    er_wait_features,
)
from wardlens.plans.er_wait.study import (
    er_wait_boosted_trees,
    er_wait_linear_model,
    er_wait_model_comparison,
    er_wait_residual_summary,
    er_wait_tree_attribution,
    er_wait_visit_explanations,
)
from wardlens.plans.ingest.admissions import admissions_ingest_report, ingest_admissions
from wardlens.plans.ingest.deliveries import (
    landing_file_check,
    read_admissions_files,
    read_er_files,
    read_wait_sheets,
)
from wardlens.plans.ingest.er_visits import er_ingest_report, ingest_er_visits
from wardlens.plans.ingest.wait_times import ingest_wait_times, wait_times_ingest_report
from wardlens.plans.model_overview import category_codes, combined_feature_importance
from wardlens.plans.quality.audits import (
    foreign_key_audit,
    wait_grain_duplicates,
    warehouse_constraint_audit,
    warehouse_integrity_audit,
)
from wardlens.plans.quality.gate import (
    clean_null_counts,
    quality_failed_rows,
    quality_gate,
    quality_unexpected_values,
)
from wardlens.plans.quality.suites import (
    admissions_quality_suite,
    er_quality_suite,
    wait_times_quality_suite,
)
from wardlens.plans.readmission.evaluation import (
    readmission_class_report,
    readmission_ranking_metrics,
    readmission_threshold_sweep,
)
from wardlens.plans.readmission.features import (
    explanation_sample,
    readmission_features,
    readmission_minority_neighbours,
    readmission_oversampling,
    readmission_stratified_split,
)
from wardlens.plans.readmission.history import (
    patient_history_features,
    readmission_history_model,
)
from wardlens.plans.readmission.labels import (
    readmission_class_balance,
    readmission_labels,
)
from wardlens.plans.readmission.monitoring import (
    readmission_calibration,
    readmission_fairness_audit,
    scoring_drift_report,
)
from wardlens.plans.readmission.risk import (
    readmission_feature_importance,
    readmission_model_export,
    readmission_risk_scoring,
    readmission_score_explanations,
)
from wardlens.plans.readmission.study import (
    readmission_boosted_oversampled,
    readmission_boosted_trees,
    readmission_logistic,
    readmission_model_comparison,
    readmission_random_forest,
    readmission_sample_contributions,
)
from wardlens.plans.reports.admissions import (
    billing_by_condition,
    condition_top_medication,
    patient_risk_profile,
    yearly_admission_kpis,
)
from wardlens.plans.reports.emergency import (
    er_outcomes_by_wait,
    er_performance_by_region,
    er_wait_heatmap,
)
from wardlens.plans.reports.operations import daily_patient_flow, hospital_scorecard
from wardlens.plans.reports.stored import stored_warehouse_reports
from wardlens.plans.reports.wait_times import (
    national_wait_vs_target,
    procedure_access_scorecard,
    provincial_wait_trends,
)
from wardlens.plans.warehouse.dimensions import (
    load_dim_condition,
    load_dim_date,
    load_dim_hospital,
    load_dim_patient,
    load_dim_procedure,
    load_dim_region,
)
from wardlens.plans.warehouse.facts import (
    load_fact_admissions,
    load_fact_er_visits,
    load_fact_wait_times,
)
from wardlens.plans.warehouse.gated_run import gated_run_with_restart
from wardlens.plans.warehouse.merges import merge_dim_patient, merge_wait_time_releases
from wardlens.plans.warehouse.refresh import warehouse_full_refresh
from wardlens.streaming.admissions import (
    stream_admissions_ingest,
    stream_readmission_alerts,
)
from wardlens.streaming.er_visits import stream_er_daily_waits, stream_er_visit_upsert
from wardlens.streaming.scoring import stream_risk_scoring

JOBS_BY_AREA = {
    "Ingest": (
        ingest_admissions,
        ingest_er_visits,
        ingest_wait_times,
        admissions_ingest_report,
        er_ingest_report,
        wait_times_ingest_report,
        read_admissions_files,
        read_er_files,
        read_wait_sheets,
        landing_file_check,
    ),
    "Quality": (
        admissions_quality_suite,
        er_quality_suite,
        wait_times_quality_suite,
        quality_gate,
        quality_unexpected_values,
        quality_failed_rows,
        foreign_key_audit,
        warehouse_constraint_audit,
        wait_grain_duplicates,
        clean_null_counts,
        warehouse_integrity_audit,
    ),
    "Warehouse": (
        load_dim_date,
        load_dim_patient,
        load_dim_hospital,
        load_dim_condition,
        load_dim_region,
        load_dim_procedure,
        load_fact_admissions,
        load_fact_er_visits,
        load_fact_wait_times,
        warehouse_full_refresh,
        gated_run_with_restart,
        merge_dim_patient,
        merge_wait_time_releases,
    ),
    "Reports": (
        yearly_admission_kpis,
        er_performance_by_region,
        billing_by_condition,
        provincial_wait_trends,
        patient_risk_profile,
        er_wait_heatmap,
        er_outcomes_by_wait,
        national_wait_vs_target,
        procedure_access_scorecard,
        hospital_scorecard,
        daily_patient_flow,
        condition_top_medication,
        stored_warehouse_reports,
    ),
    "Analysis": (
        raw_column_profile,
        raw_value_counts,
        raw_table_preview,
        er_wait_summary_stats,
        billing_summary_stats,
        billing_histogram,
        billing_box_by_admission_type,
        stay_length_by_condition,
        monthly_admissions_trend,
        er_wait_by_urgency,
        er_wait_density_by_urgency,
        er_urban_rural_welch_test,
        provincial_wait_series,
        hip_wait_pivot,
        hip_wait_change,
        national_wait_slopes,
        national_wait_forecast,
        provincial_wait_forecasts,
        stored_forecast_outlook,
        wait_trend_changepoints,
        wait_forecast_backtest,
        approx_column_cardinality,
        approx_billing_quartiles,
        clean_value_counts,
        stay_length_box_by_condition,
    ),
    "Readmission models": (
        readmission_labels,
        readmission_class_balance,
        readmission_features,
        patient_history_features,
        readmission_stratified_split,
        readmission_minority_neighbours,
        readmission_oversampling,
        explanation_sample,
        readmission_model_comparison,
        readmission_history_model,
        readmission_logistic,
        readmission_boosted_trees,
        readmission_random_forest,
        readmission_boosted_oversampled,
        readmission_model_export,
        readmission_feature_importance,
        readmission_sample_contributions,
        readmission_risk_scoring,
        readmission_score_explanations,
        readmission_threshold_sweep,
        readmission_class_report,
        readmission_ranking_metrics,
        readmission_calibration,
        readmission_fairness_audit,
        scoring_drift_report,
    ),
    "Emergency wait models": (
        er_wait_features,
        er_leakage_check,
        er_wait_model_comparison,
        er_wait_linear_model,
        er_wait_boosted_trees,
        er_wait_tree_attribution,
        er_wait_visit_explanations,
        er_wait_error_metrics,
        er_wait_residual_summary,
    ),
    "Both models": (
        category_codes,
        combined_feature_importance,
    ),
    "Streams": (
        stream_admissions_ingest,
        stream_er_visit_upsert,
        stream_er_daily_waits,
        stream_readmission_alerts,
        stream_risk_scoring,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
