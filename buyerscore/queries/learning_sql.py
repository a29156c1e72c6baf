"""DuckDB SQL for the model queries that have a closed-form solution."""

from buyerscore.queries.shared_sql import RATINGS_WITH_OUTCOMES

# Non-increasing isotonic regression using the min-max formula: the fitted rate at step i is the
# minimum over a <= i of the maximum over b >= i of the weighted mean of steps a..b (51 at most).
CALIBRATE_RATINGS = f"""
    WITH steps AS (
        SELECT floor(customer_rating * 10)::INT AS rating_step, sum(later)::BIGINT AS shipments,
               sum(later_returned)::BIGINT AS returned
        FROM {RATINGS_WITH_OUTCOMES} WHERE later > 0 GROUP BY ALL),
    listed AS (
        SELECT *, row_number() OVER whole AS position, list(returned) OVER whole AS all_returned,
               list(shipments) OVER whole AS all_shipments
        FROM steps
        WINDOW whole AS (
            ORDER BY rating_step ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
    SELECT rating_step, shipments, returned / shipments AS observed_rate,
           list_min([list_max([list_sum(all_returned[a:b]) / list_sum(all_shipments[a:b])
                               FOR b IN generate_series(position, len(all_shipments))])
                     FOR a IN generate_series(1, position)]) AS fitted_rate
    FROM listed"""
