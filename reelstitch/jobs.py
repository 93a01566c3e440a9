"""Registry of CLI jobs. Each job takes a SparkSession and a directory of standard tables."""

from reelstitch.learning import catalog_gaps as learning_catalog_gaps
from reelstitch.learning import key_synonyms as learning_key_synonyms
from reelstitch.learning import raters as learning_raters
from reelstitch.learning import recommendations as learning_recommendations
from reelstitch.learning import record_matching as learning_record_matching
from reelstitch.plans.catalog import audits as catalog_audits
from reelstitch.plans.catalog import linkage as catalog_linkage
from reelstitch.plans.catalog import publish as catalog_publish
from reelstitch.plans.catalog import reconcile as catalog_reconcile
from reelstitch.plans.catalog import unfold as catalog_unfold
from reelstitch.plans.metadata import changes as metadata_changes
from reelstitch.plans.metadata import cleaning as metadata_cleaning
from reelstitch.plans.network import audiences as network_audiences
from reelstitch.plans.network import identity as network_identity
from reelstitch.plans.network import people as network_people
from reelstitch.plans.ratings import bias as ratings_bias
from reelstitch.plans.ratings import cleaning as ratings_cleaning
from reelstitch.plans.ratings import counts as ratings_counts
from reelstitch.plans.ratings import point_in_time as ratings_point_in_time
from reelstitch.plans.ratings import reach as ratings_reach
from reelstitch.plans.ratings import trends as ratings_trends
from reelstitch.plans.reports import audience as reports_audience
from reelstitch.plans.reports import financials as reports_financials
from reelstitch.plans.scrape import audits as scrape_audits
from reelstitch.plans.scrape import cleaning as scrape_cleaning
from reelstitch.plans.scrape import deliveries as scrape_deliveries
from reelstitch.streaming import films as streaming_films
from reelstitch.streaming import ratings as streaming_ratings

JOBS = {
    job.__name__: job
    for job in (
        scrape_cleaning.scraped_cells,
        scrape_cleaning.screen_film_records,
        scrape_cleaning.fold_alternate_titles,
        scrape_cleaning.merge_key_synonyms,
        scrape_cleaning.first_record_per_film,
        scrape_cleaning.prune_sparse_columns,
        scrape_cleaning.pruned_film_records,
        scrape_cleaning.normalize_money,
        scrape_cleaning.normalize_release_dates,
        scrape_cleaning.normalize_running_times,
        scrape_cleaning.clean_scraped_records,
        scrape_cleaning.wide_scraped_films,
        scrape_deliveries.ingest_scrape_json,
        scrape_deliveries.load_scrape_files,
        scrape_audits.discover_keys,
        scrape_audits.preview_first_records,
        scrape_audits.audit_non_string_cells,
        scrape_audits.audit_unmatched_money,
        scrape_audits.scraped_key_drift,
        scrape_audits.text_format_census,
        scrape_audits.synonym_overwrite_audit,
        scrape_audits.identifier_collisions,
        scrape_audits.approx_key_cardinality,
        metadata_cleaning.clean_metadata,
        metadata_cleaning.ingest_metadata_csv,
        metadata_cleaning.audit_adult_flag,
        metadata_cleaning.audit_metadata_casts,
        metadata_cleaning.metadata_column_profile,
        metadata_cleaning.duplicate_metadata_keys,
        metadata_changes.metadata_upsert,
        metadata_changes.metadata_history,
        ratings_cleaning.ingest_ratings_csv,
        ratings_cleaning.typed_ratings,
        ratings_cleaning.current_ratings,
        ratings_point_in_time.ratings_as_of_metadata,
        ratings_counts.rating_histogram,
        ratings_counts.histogram_incremental_merge,
        ratings_trends.monthly_rating_trend,
        ratings_trends.rating_burst_days,
        ratings_trends.rating_delivery_lag,
        ratings_reach.approx_distinct_raters,
        ratings_reach.heavy_hitter_films,
        ratings_bias.debiased_film_scores,
        catalog_reconcile.match_sources,
        catalog_reconcile.reconciled_catalog,
        catalog_reconcile.catalog_with_histogram,
        catalog_publish.keyed_catalog,
        catalog_publish.catalog_refresh_changes,
        catalog_unfold.film_credits,
        catalog_unfold.film_attributes,
        catalog_unfold.film_titles,
        catalog_audits.video_value_counts,
        catalog_audits.language_value_counts,
        catalog_audits.load_row_funnel,
        catalog_audits.source_disagreement,
        catalog_audits.scraped_date_accuracy,
        catalog_audits.zero_fill_provenance,
        catalog_audits.orphan_ratings,
        catalog_audits.quarantine_report,
        catalog_linkage.unmatched_films,
        catalog_linkage.suspect_matches,
        catalog_linkage.title_year_linkage,
        reports_audience.film_rating_summary,
        reports_audience.top_films_by_genre,
        reports_audience.director_track_record,
        reports_financials.genre_decade_financials,
        reports_financials.collection_sequel_returns,
        reports_financials.approx_catalog_quantiles,
        network_identity.film_identity_clusters,
        network_people.frequent_collaborators,
        network_people.people_influence_rank,
        network_people.collaboration_distance,
        network_audiences.similar_films,
        network_audiences.approx_shared_audience,
        streaming_ratings.stream_rating_counts,
        streaming_ratings.stream_daily_ratings,
        streaming_ratings.stream_rating_dedup,
        streaming_ratings.stream_rating_sessions,
        streaming_ratings.stream_ratings_enriched,
        streaming_films.stream_scraped_first_seen,
        streaming_films.stream_catalog_upkeep,
        streaming_films.stream_match_deliveries,
        learning_raters.predict_held_out_ratings,
        learning_raters.rater_taste_segments,
        learning_recommendations.recommend_films,
        learning_catalog_gaps.estimate_missing_revenue,
        learning_catalog_gaps.predict_missing_genre,
        learning_record_matching.learned_record_matching,
        learning_key_synonyms.suggest_key_synonyms,
    )
}
