WITH objects AS MATERIALIZED (
    SELECT DISTINCT props FROM events WHERE CASE WHEN json_valid(props) THEN json_type(props) = 'OBJECT' END
), members AS (
    SELECT props, arg_max_null(
        CASE WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN m.value::DOUBLE END, m.id) AS amount
    FROM objects LEFT JOIN json_each(props) m ON true
    GROUP BY props, m.key
), totals AS (
    SELECT props, count(amount) AS nb_orders, coalesce(sum(amount), 0) AS total_order_value FROM members GROUP BY props
)
SELECT event_id, nb_orders, total_order_value FROM events LEFT JOIN totals USING (props)
