"""Shared expressions for the DuckDB reference queries that define each job's expected output.

The queries use none of the jobs' optimizations, so tests can use them as an independent check.
"""

MONTH = "strftime(transaction_date, '%Y-%m')"
TYPE_NAME = "CASE type_id WHEN 1 THEN 'Withdrawal' WHEN 2 THEN 'Deposit' WHEN 3 THEN 'Transfer' END"
AUDIT_TYPE_ID = "CASE upper(type) WHEN 'WITHDRAWAL' THEN 1 WHEN 'DEPOSIT' THEN 2 WHEN 'TRANSFER' THEN 3 END::BIGINT"
VOLUME_AGGREGATES = "count(*) AS txn_count, sum(amount) AS total_amount"
TOTALS_BY_TYPE = """coalesce(sum(amount) FILTER (type_id = 1), 0) AS withdrawal_total,
       coalesce(sum(amount) FILTER (type_id = 2), 0) AS deposit_total,
       coalesce(sum(amount) FILTER (type_id = 3), 0) AS transfer_total"""


def cents(amount: str) -> str:
    return f"(({amount})::DECIMAL(34,2) * 100)::HUGEINT"


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a quotient rounded half away from zero to 2 decimal places.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    a = cents(numerator)
    b = f"nullif({cents(denominator)}, 0)"
    return f"((sign({a}) * sign({b}) * ((200 * abs({a}) + abs({b})) // (2 * abs({b}))))::DECIMAL(30,0) * 0.01)"


def normalize_text(text: str) -> str:
    return f"strip_accents(lower({text}))"


MEAN = ratio("sum(amount)", "count(*)")
