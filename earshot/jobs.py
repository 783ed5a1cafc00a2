"""Job registry. The CLI exposes exactly the jobs listed in ``__all__``."""

from earshot.ml.appeal import podcast_appeal_model
from earshot.ml.episode_features import (
    episode_history_features,
    episode_text_features,
    episode_training_set,
)
from earshot.ml.forecast import (
    episode_performance_forecast,
    forecast_evaluation,
    forecast_explanations,
    new_episode_forecast,
)
from earshot.ml.ratings import listener_ratings
from earshot.ml.recommendations import (
    blended_recommendations,
    collaborative_rating_validation,
    collaborative_recommendations,
    content_recommendations,
    hybrid_recommendations,
    popular_fallback_recommendations,
    recommendation_evaluation,
    served_recommendations,
)
from earshot.ml.refresh import refresh_models
from earshot.ml.scorecard import model_scorecard
from earshot.ml.segments import (
    segment_count_selection,
    segment_feature_importance,
    segment_profiles,
    user_feature_components,
    user_profiles,
    user_segmentation,
)
from earshot.ml.term_weights import episode_term_weights, podcast_term_weights
from earshot.ml.user_features import (
    user_churn_preferences,
    user_content_features,
    user_engagement_features,
    user_platform_features,
)
from earshot.plans.analytics.audience import (
    busiest_markets,
    content_diversity_leaders,
    engagement_segments,
    event_breakdowns,
    last_hour_activity,
    skip_behavior_bands,
    top_active_users,
    top_episodes_by_listens,
    top_platform_user_types,
    user_type_segments,
    user_type_sessions,
)
from earshot.plans.analytics.catalog import (
    catalog_top_podcasts,
    category_performance,
    download_estimates,
    episode_title_search,
    podcast_directory,
    podcast_monthly_rollup,
    recent_publishing,
)
from earshot.plans.analytics.engagement import (
    daily_podcast_metrics,
    daily_tenant_podcast_report,
    daily_user_engagement,
    engagement_dashboard,
    top_episodes_by_engagement,
)
from earshot.plans.analytics.exploration import (
    feed_inventory,
    system_metrics,
    table_overview,
    table_previews,
)
from earshot.plans.analytics.social import (
    daily_mention_trend,
    episode_tier_sentiment,
    influence_tiers,
    mention_hour_profile,
    notable_mentions,
    podcast_sentiment,
    sentiment_reach,
    weekly_mention_trends,
)
from earshot.plans.analytics.tenants import (
    tenant_dashboard_metrics,
    tenant_segment_engagement,
    tenant_totals,
    trending_episodes,
)
from earshot.plans.ingestion.all_sources import ingest_all_sources
from earshot.plans.ingestion.events import ingest_listening_events, load_event_delivery
from earshot.plans.operations.query_log import (
    query_cost_report,
    query_time_baselines,
)
from earshot.plans.operations.quotas import tenant_quota_usage
from earshot.plans.operations.security import (
    audit_severity_alerts,
    daily_security_summary,
)
from earshot.plans.operations.service import (
    availability_incidents,
    endpoint_health_summary,
    inference_latency_report,
    rate_limit_replay,
    service_level_report,
)
from earshot.plans.quality.checks import (
    model_quality_checks,
    quarantine_failed_events,
    source_quality_checks,
)
from earshot.plans.quality.profiles import column_null_profile, source_freshness
from earshot.plans.reporting.ad_hoc import run_query
from earshot.plans.reporting.analyses import run_analysis_reports
from earshot.plans.reporting.build import build_reporting_marts
from earshot.plans.reporting.marts import (
    events_with_context,
    platform_performance,
    podcast_social_profile,
    social_sentiment_by_platform,
    user_engagement_summary,
)
from earshot.plans.tenant_datasets import publish_tenant_datasets
from earshot.plans.warehouse.build import build_warehouse
from earshot.plans.warehouse.dimensions import dim_episodes, dim_podcast
from earshot.plans.warehouse.facts import (
    engagement_score_with_actions,
    fct_events_incremental,
    fct_listening_events,
)
from earshot.plans.warehouse.history import dim_podcast_history, podcast_snapshot
from earshot.plans.warehouse.performance import podcast_performance_metrics
from earshot.plans.warehouse.staging import (
    stage_episodes,
    stage_listening_events,
    stage_podcasts,
)
from earshot.streaming.alerts import (
    stream_error_rate_alerts,
    stream_failed_auth_blocks,
    stream_latency_alerts,
)
from earshot.streaming.listening import (
    run_listening_stream,
    stream_dedup_events,
    stream_engagement_scores,
    stream_events_to_bronze,
    stream_window_metrics,
)
from earshot.streaming.live_warehouse import stream_to_warehouse
from earshot.streaming.repair import late_event_audit, window_metrics_backfill

__all__ = [
    "load_event_delivery",
    "ingest_listening_events",
    "ingest_all_sources",
    "source_quality_checks",
    "model_quality_checks",
    "quarantine_failed_events",
    "source_freshness",
    "column_null_profile",
    "build_warehouse",
    "stage_podcasts",
    "stage_episodes",
    "stage_listening_events",
    "dim_podcast",
    "dim_episodes",
    "fct_listening_events",
    "fct_events_incremental",
    "engagement_score_with_actions",
    "podcast_performance_metrics",
    "dim_podcast_history",
    "podcast_snapshot",
    "build_reporting_marts",
    "podcast_social_profile",
    "events_with_context",
    "user_engagement_summary",
    "platform_performance",
    "social_sentiment_by_platform",
    "run_analysis_reports",
    "run_query",
    "run_listening_stream",
    "stream_to_warehouse",
    "stream_events_to_bronze",
    "stream_engagement_scores",
    "stream_window_metrics",
    "stream_dedup_events",
    "window_metrics_backfill",
    "late_event_audit",
    "stream_failed_auth_blocks",
    "stream_error_rate_alerts",
    "stream_latency_alerts",
    "system_metrics",
    "table_overview",
    "table_previews",
    "feed_inventory",
    "event_breakdowns",
    "top_active_users",
    "engagement_segments",
    "top_episodes_by_listens",
    "content_diversity_leaders",
    "skip_behavior_bands",
    "user_type_segments",
    "user_type_sessions",
    "top_platform_user_types",
    "busiest_markets",
    "last_hour_activity",
    "engagement_dashboard",
    "top_episodes_by_engagement",
    "daily_podcast_metrics",
    "daily_user_engagement",
    "daily_tenant_podcast_report",
    "trending_episodes",
    "tenant_segment_engagement",
    "tenant_dashboard_metrics",
    "tenant_totals",
    "publish_tenant_datasets",
    "podcast_sentiment",
    "notable_mentions",
    "influence_tiers",
    "sentiment_reach",
    "daily_mention_trend",
    "mention_hour_profile",
    "episode_tier_sentiment",
    "weekly_mention_trends",
    "catalog_top_podcasts",
    "category_performance",
    "podcast_monthly_rollup",
    "episode_title_search",
    "podcast_directory",
    "recent_publishing",
    "download_estimates",
    "episode_text_features",
    "episode_history_features",
    "episode_training_set",
    "episode_performance_forecast",
    "forecast_evaluation",
    "forecast_explanations",
    "new_episode_forecast",
    "user_engagement_features",
    "user_content_features",
    "user_platform_features",
    "user_churn_preferences",
    "user_segmentation",
    "user_profiles",
    "segment_count_selection",
    "segment_profiles",
    "segment_feature_importance",
    "user_feature_components",
    "podcast_term_weights",
    "episode_term_weights",
    "listener_ratings",
    "podcast_appeal_model",
    "collaborative_recommendations",
    "content_recommendations",
    "hybrid_recommendations",
    "blended_recommendations",
    "popular_fallback_recommendations",
    "served_recommendations",
    "collaborative_rating_validation",
    "recommendation_evaluation",
    "model_scorecard",
    "refresh_models",
    "rate_limit_replay",
    "service_level_report",
    "endpoint_health_summary",
    "inference_latency_report",
    "availability_incidents",
    "audit_severity_alerts",
    "daily_security_summary",
    "tenant_quota_usage",
    "query_cost_report",
    "query_time_baselines",
]
