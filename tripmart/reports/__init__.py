"""Reports on revenue, demand, prices and zones."""

from tripmart.reports.demand import (
    busiest_hour_per_day,
    distance_mix_by_month,
    peak_concurrent_trips,
    weekly_demand_profile,
)
from tripmart.reports.fleet import ride_pooling_potential, zone_vehicle_balance
from tripmart.reports.prices import (
    clipped_cost_per_mile,
    cost_per_mile_percentiles,
    speed_by_hour,
    tips_by_zone,
    top_fares_per_day,
)
from tripmart.reports.revenue import (
    calendar_rollup,
    daily_revenue_trend,
    fare_cube,
    net_of_refunds,
)
from tripmart.reports.summaries import (
    approx_dimension_sizes,
    approx_fare_quantiles,
    daily_summary_merge,
)
from tripmart.reports.zones import (
    district_flows,
    frequent_routes,
    top_destinations_per_zone,
    zone_rank,
    zone_travel_times,
)

__all__ = [
    "approx_dimension_sizes",
    "approx_fare_quantiles",
    "busiest_hour_per_day",
    "calendar_rollup",
    "clipped_cost_per_mile",
    "cost_per_mile_percentiles",
    "daily_revenue_trend",
    "daily_summary_merge",
    "distance_mix_by_month",
    "district_flows",
    "fare_cube",
    "frequent_routes",
    "net_of_refunds",
    "peak_concurrent_trips",
    "ride_pooling_potential",
    "speed_by_hour",
    "tips_by_zone",
    "top_destinations_per_zone",
    "top_fares_per_day",
    "weekly_demand_profile",
    "zone_rank",
    "zone_travel_times",
    "zone_vehicle_balance",
]
