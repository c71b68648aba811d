"""Plans for the stored ranked table: auditing, compaction and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasewatch.jobs.maintenance import compact_ranked, import_ranked
from phrasewatch.operators import mining, ranked_history
from phrasewatch.operators.active import build_active_timeline
from phrasewatch.settings import Settings
from phrasewatch.sources.store import Store
from phrasewatch.sources.tables import read_table


def active_pattern_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patterns a matcher would have loaded after each stored window.

    This shows whether a gap in a chart means that the pattern did not occur or that it was not active.
    """
    return build_active_timeline(_read_ranked_patterns(spark, data_dir))


def ranked_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored window against the recognizer's rules.

    Counts incomplete, duplicate, below-threshold and incorrectly scored rows, all of which use up the matcher's
    limited pattern slots.
    """
    return ranked_history.audit_windows(_read_ranked_patterns(spark, data_dir))


def ranked_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the ranked table and return it with each row's rank.

    Patterns are deduplicated within each window, keeping the highest count. Windows are rescored and limited to the
    top 20 rows.
    """
    store = Store.scratch(spark)
    import_ranked(_read_ranked_patterns(spark, data_dir), store)
    compact_ranked(store, Settings())
    return mining.top_patterns(
        store.table("ranked").read().select(*mining.RANKED_COLUMNS), mining.WINDOW_KEYS
    )


def pattern_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interval of consecutive minutes in which a pattern stayed ranked.

    Long intervals indicate background noise; short ones indicate events.
    """
    return ranked_history.compute_pattern_lifetimes(
        _read_ranked_patterns(spark, data_dir)
    )


def ranking_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patterns that entered and left the ranking from one window to the next.

    A low `overlap` with the previous window marks the minute in which the system's behaviour changed.
    """
    return ranked_history.compute_ranking_churn(_read_ranked_patterns(spark, data_dir))


def _read_ranked_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ranked_patterns")
