"""Star schema: time and distance dimensions with dense surrogate keys, and one fact per trip."""

from tripmart.star.audit import star_integrity_audit
from tripmart.star.dimensions import (
    distance_dimension,
    time_dimension,
    time_dimension_upsert,
)
from tripmart.star.facts import fact_by_date_key, fact_table
from tripmart.star.revenue_mart import publish_revenue_mart
from tripmart.star.schema import (
    build_star_schema,
    star_incremental_load,
    star_sql_access,
)

__all__ = [
    "build_star_schema",
    "distance_dimension",
    "fact_by_date_key",
    "fact_table",
    "publish_revenue_mart",
    "star_incremental_load",
    "star_integrity_audit",
    "star_sql_access",
    "time_dimension",
    "time_dimension_upsert",
]
