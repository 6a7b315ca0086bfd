"""SQL text shared by the reference queries written for DuckDB.

Several reports carry a plain-SQL statement of what they compute. The
statements run on DuckDB over tables registered under their own names and
serve as an independent check of the DataFrame code. These helpers spell
out the same exact, halves-away-from-zero rounding in integer arithmetic.
"""

LATENESS_CTE = """shipments AS (
    SELECT *,
        CASE WHEN days_for_shipping_real IS NOT NULL AND days_for_shipment_scheduled IS NOT NULL
                  AND days_for_shipping_real > days_for_shipment_scheduled THEN 1 ELSE 0 END AS is_late,
        CASE WHEN days_for_shipping_real - days_for_shipment_scheduled < 0 THEN 0
             ELSE days_for_shipping_real - days_for_shipment_scheduled END AS delay_days
    FROM shipment_lines
)"""


def ratio_sql(num: str, den: str, places: int) -> str:
    """SQL for round(num / den, places), exact, halves away from zero."""
    s = 10**places
    a, b = f"(({num})::HUGEINT)", f"(({den})::HUGEINT)"
    return (
        f"(CASE WHEN {b} = 0 THEN NULL ELSE "
        f"(CASE WHEN ({a} < 0) <> ({b} < 0) THEN -1 ELSE 1 END) * "
        f"((2 * abs({a}) * {s} + abs({b})) // (2 * abs({b})))::DOUBLE / {s} END)"
    )


def pct_sql(part: str, whole: str, places: int = 1) -> str:
    return ratio_sql(f"100 * ({part})", whole, places)


def risk_sql(late: str = "sum(is_late)", rows: str = "count(*)", dsum: str = "sum(delay_days)",
             dcnt: str = "count(delay_days)") -> str:
    num = f"70 * ({late})::HUGEINT * ({dcnt}) + 3 * ({dsum})::HUGEINT * ({rows})"
    return ratio_sql(num, f"({rows})::HUGEINT * ({dcnt})", 1)
