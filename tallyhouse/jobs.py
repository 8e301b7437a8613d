"""Registry of all warehouse jobs by name, used by the CLI and by schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.plans.audits import consistency, constraints, feeds
from tallyhouse.plans.changes import todos, users
from tallyhouse.plans.collaboration import network
from tallyhouse.plans.engagement import cohorts, habits, history, sketches
from tallyhouse.plans.exchange import csv_files, databases
from tallyhouse.plans.kpis import adoption, audience, charts, report, stored, usage
from tallyhouse.plans.loading import staged
from tallyhouse.plans.marts import reconcile, refresh, tables
from tallyhouse.plans.models import (
    automation,
    churn,
    completion,
    forecast,
    segments,
    suggestions,
)
from tallyhouse.plans.synthetic import additions, dataset, flat_files, lookalike, sample
from tallyhouse.plans.tasks import durations, names, overview
from tallyhouse.streaming import closed_days, engagement, loading, marts, sessions

_JOBS = (
    refresh.refresh_warehouse,
    refresh.agg_daily_user_todo,
    refresh.dim_user,
    refresh.refresh_date_range,
    reconcile.reconcile_daily_mart,
    tables.agg_daily_user_todo_corrected,
    tables.dim_user_corrected,
    tables.agg_daily_staged_todo,
    report.kpi_report,
    stored.refresh_kpi_history,
    audience.dau,
    audience.mau,
    audience.stickiness,
    audience.churned_users,
    audience.returned_users,
    adoption.new_registrations,
    adoption.new_user_4oo7,
    usage.avg_lists_per_user,
    usage.avg_todos_per_user,
    usage.list_completion_pct,
    charts.active_users_series,
    charts.tasks_by_name_series,
    charts.open_backlog_series,
    history.engagement_history,
    history.growth_accounting,
    sketches.approx_active_users,
    cohorts.cohort_retention,
    cohorts.activation_by_cohort,
    cohorts.onboarding_funnel,
    cohorts.churn_survival,
    habits.activity_streaks,
    habits.activity_spikes,
    habits.returned_logins,
    habits.usage_distribution,
    overview.preview_head,
    overview.todo_details,
    overview.activity_rollup,
    durations.time_to_finish,
    durations.approx_time_to_finish,
    names.top_tasks_per_month,
    names.approx_frequent_tasks,
    names.frequent_task_sets,
    constraints.audit_not_null,
    constraints.audit_primary_key,
    constraints.audit_unique,
    constraints.audit_foreign_key,
    constraints.audit_type_limits,
    consistency.audit_time_order,
    consistency.audit_finish_state,
    consistency.audit_dim_user,
    feeds.audit_feed_lateness,
    staged.load_app_tables,
    staged.load_with_quarantine,
    todos.merge_todo_changes,
    todos.refresh_from_changes,
    users.merge_user_history,
    csv_files.csv_user_ingest,
    csv_files.csv_list_ingest,
    csv_files.csv_todo_export,
    databases.extract_app_tables,
    databases.control_totals,
    databases.database_publish_marts,
    databases.populate_app_database,
    databases.append_to_app_database,
    dataset.generate_app_dataset,
    additions.gen_users,
    additions.gen_lists,
    additions.gen_todos,
    additions.gen_capped_last_login,
    flat_files.generate_user_csv,
    flat_files.generate_list_csv,
    lookalike.generate_lookalike_dataset,
    sample.sample_app_dataset,
    network.collaboration_groups,
    network.collaborator_rank,
    churn.predict_churn,
    completion.predict_todo_completion,
    forecast.forecast_active_users,
    segments.segment_users,
    suggestions.recommend_tasks,
    automation.detect_automated_accounts,
    automation.kpi_report_without_automated,
    marts.stream_daily_user_todo,
    marts.stream_dim_user,
    engagement.stream_active_users,
    engagement.stream_user_lifecycle,
    engagement.stream_new_user_4oo7,
    sessions.stream_user_sessions,
    closed_days.stream_closed_task_days,
    loading.stream_load_todos,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
