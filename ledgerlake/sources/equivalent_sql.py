"""DuckDB SQL views of the ledger and its feeds, shared by several jobs' queries."""

from ledgerlake.functions.equivalent_sql import normalize_text

TRANSACTIONS_WITH_ACCOUNT = """(
    SELECT t.*, a.owner, a.bank_id, a.iban, a.withdrawal_limit, a.transfer_limit
    FROM bank_transactions t JOIN bank_accounts a ON a.id = t.account_id
)"""

TRANSACTIONS_WITH_CUSTOMER = f"(SELECT b.*, u.name, u.email, u.start_date FROM {TRANSACTIONS_WITH_ACCOUNT} b JOIN bank_users u ON u.id = b.owner)"

REQUESTS = """(
    SELECT *, coalesce(
        amount > 0 AND requested_at IS NOT NULL
        AND source_account_id IN (SELECT id FROM bank_accounts)
        AND dest_account_id IN (SELECT id FROM bank_accounts)
        AND initiator_user_id IN (SELECT id FROM bank_users), false) AS valid
    FROM (SELECT DISTINCT * FROM transfer_requests)
)"""

TRANSFER_LEGS = f"""(
    SELECT batch_id, source_account_id AS account_id, amount AS debit, NULL AS credit, -amount AS delta
    FROM {REQUESTS} WHERE valid
    UNION ALL
    SELECT batch_id, dest_account_id, NULL, amount, amount FROM {REQUESTS} WHERE valid
)"""

FEED_LINES = """(
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM (SELECT DISTINCT * FROM load_rows)
)"""


def cast_if_matches(pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match(@, '{pattern}') THEN try_cast(@ AS {sql_type}) END"


def decimal(precision: int, scale: int) -> str:
    max_precision_cast = cast_if_matches("-?[0-9]+([.][0-9]+)?", f"DECIMAL(38,{scale})")
    return f"try_cast({max_precision_cast} AS DECIMAL({precision},{scale}))"


def text(max_length: int) -> str:
    return f"CASE WHEN length(@) <= {max_length} THEN @ END"


# Cast templates, where @ is the placeholder for the raw string. Each evaluates to null for invalid input.
ID_CAST = cast_if_matches("[0-9]+", "BIGINT")
DATE = cast_if_matches("[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE")
TIMESTAMP_CAST = cast_if_matches(
    "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", "TIMESTAMP"
)
MONEY_CAST = decimal(15, 2)


def validate_lines_sql(
    target: str,
    field_casts: dict[str, str],
    defaults: dict[str, str],
    nullable=(),
    orphan="false",
) -> str:
    """Build a subquery that returns the target table's feed lines with typed fields and a validation outcome."""
    raw_exprs = {name: f"(doc ->> '{name}')" for name in field_casts}
    typed_exprs = {
        name: template.replace("@", raw_exprs[name])
        for name, template in field_casts.items()
    }
    for name, default in defaults.items():
        typed_exprs[name] = (
            f"CASE WHEN list_contains(json_keys(doc), '{name}') THEN {typed_exprs[name]} ELSE {default} END"
        )
    has_missing_field = " OR ".join(
        f"({name} IS NULL AND {raw_exprs[name]} IS NULL)"
        for name in field_casts
        if name not in nullable
    )
    has_invalid_value = " OR ".join(
        f"({name} IS NULL AND {raw_exprs[name]} IS NOT NULL)" for name in field_casts
    )
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in typed_exprs.items())
    return f"""(
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed' WHEN {has_missing_field} THEN 'missing' WHEN {has_invalid_value} THEN 'bad_value'
                   WHEN {orphan} THEN 'orphan' ELSE 'loaded' END AS outcome
    FROM (SELECT *, {select_list} FROM {FEED_LINES} WHERE target = '{target}')
)"""


def flag_duplicates_sql(lines_sql: str, table_name: str, column_name: str) -> str:
    dedup_key = normalize_text(column_name)
    return f"""(
    SELECT * REPLACE (CASE WHEN outcome = 'loaded' AND (
        {dedup_key} IN (SELECT {dedup_key} FROM {table_name}) OR line_id > min(line_id) OVER (PARTITION BY outcome, {dedup_key})
    ) THEN 'duplicate' ELSE outcome END AS outcome)
    FROM {lines_sql}
)"""


TRANSACTION_FIELDS = {
    "account_id": ID_CAST,
    "type_id": ID_CAST,
    "amount": MONEY_CAST,
    "transaction_date": TIMESTAMP_CAST,
}
TRANSACTION_LINES = validate_lines_sql(
    "bank_transactions",
    TRANSACTION_FIELDS,
    {"transaction_date": "received_at"},
    orphan="account_id NOT IN (SELECT id FROM bank_accounts) OR type_id NOT IN (1, 2, 3)",
)
VALID_TRANSACTION_LINES = (
    f"(SELECT * FROM {TRANSACTION_LINES} WHERE outcome = 'loaded')"
)
