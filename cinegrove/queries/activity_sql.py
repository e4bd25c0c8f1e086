"""DuckDB SQL reference queries for the exact (non-approximate) jobs in ``activity``."""

from cinegrove.queries.common_sql import BIN_CTES, build_activity_ctes, build_query

DAILY_INTERACTIONS = build_query(
    build_activity_ctes(), select="SELECT movie_id, day_key, interact_count FROM days"
)

INTERACTION_STATS = build_query(
    build_activity_ctes(), select="SELECT * FROM statistics"
)

INTERACTION_QUANTILE_BINS = build_query(
    build_activity_ctes(), BIN_CTES, select="SELECT * FROM quantile_bins"
)

INTERACTION_UNIFORM_BINS = build_query(
    build_activity_ctes(), BIN_CTES, select="SELECT * FROM uniform_bins"
)
