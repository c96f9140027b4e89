"""Test order-dependent posting and net settlement against sequential reference implementations."""

import itertools
import json
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from ledgerlake import TableStore
from ledgerlake.integrity.reconciliation import (
    reconcile_audit,
    reconcile_transaction_details,
)
from ledgerlake.posting import funding, settlement
from ledgerlake.posting.cash import post_cash_operations
from ledgerlake.posting.in_order import post_transfers_in_order
from ledgerlake.posting.movements import apply_balance_deltas
from ledgerlake.posting.settlement import settle_funded_transfers
from ledgerlake.sources.equivalent_sql import REQUESTS, TRANSACTION_LINES
from tests.support import (
    NOON,
    Stop,
    make_account,
    line,
    run_sql,
    stopping_at,
    make_transfer_request,
    collect_tuples,
    make_user,
    write_ledger,
)


def read_queue(folder):
    columns = "request_id, source_account_id, dest_account_id, amount, valid"
    requests = collect_tuples(
        run_sql(
            folder,
            f"SELECT {columns} FROM {REQUESTS} ORDER BY requested_at, request_id",
        )
    )
    accounts = run_sql(folder, "FROM bank_accounts")
    return (
        requests,
        dict(collect_tuples(accounts, "id", "balance")),
        dict(collect_tuples(accounts, "id", "overdrawn_limit")),
    )


def get_max_ids(folder, *tables):
    return [
        collect_tuples(run_sql(folder, f"SELECT coalesce(max(id), 0) FROM {table}"))[0][
            0
        ]
        for table in tables
    ]


def post_transfers_sequentially(folder):
    requests, balances, limits = read_queue(folder)
    outcomes, id_offsets = set(), itertools.count(1)
    max_ids = get_max_ids(folder, "bank_transactions", "audit_logs")
    for id, source, dest, amount, is_valid in requests:
        if not is_valid:
            outcomes.add((id, "invalid", None, None, None))
        elif balances[source] - amount < -limits[source]:
            outcomes.add((id, "rolled_back", balances[source], None, None))
        else:
            balances[source] -= amount
            balances[dest] += amount
            id_offset = next(id_offsets)
            outcomes.add(
                (
                    id,
                    "committed",
                    balances[source],
                    *(max_id + id_offset for max_id in max_ids),
                )
            )
    return outcomes, balances


def find_underfunded_senders(transfers, balances, limits):
    balance_deltas = Counter()
    for _, source, dest, amount, _ in transfers:
        balance_deltas[source] -= amount
        balance_deltas[dest] += amount
    return {
        source
        for _, source, *_ in transfers
        if balances[source] + balance_deltas[source] < -limits[source]
    }


def group_into_queues(requests):
    queues = defaultdict(list)
    for row in requests:
        if row[-1]:
            queues[row[1]].append(row)
    return queues


def settle_by_elimination(folder):
    requests, balances, limits = read_queue(folder)
    queues = group_into_queues(requests)
    while underfunded := find_underfunded_senders(
        [row for queue in queues.values() for row in queue], balances, limits
    ):
        for source in underfunded:
            queues[source].pop()
    settled_ids = {row[0] for queue in queues.values() for row in queue}
    return {(row[0], row[0] in settled_ids) for row in requests if row[-1]}


def write_queue(folder, balances, transfers):
    """Write a ledger with transfer requests built from (source, destination, amount) tuples, three per second."""
    return write_ledger(
        folder,
        bank_users=[make_user(1)],
        bank_accounts=[
            make_account(id, balance=balance) for id, balance in balances.items()
        ],
        transfer_requests=[
            make_transfer_request(id, *row, NOON + timedelta(seconds=id // 3))
            for id, row in enumerate(transfers)
        ],
    )


@pytest.fixture(scope="module")
def chains(tmp_path_factory):
    """Write a ledger with two long transfer chains (only the first is funded) and an account near its overdraft limit."""
    rng = random.Random(1)
    chain_transfers = [(id, id + 1, 100) for id in (*range(100, 250), *range(300, 450))]
    near_limit_transfers = [
        rng.choice([(1, 2), (1, 2), (2, 1), (1, 1)]) + (rng.randint(1, 9),)
        for _ in range(300)
    ]
    balances = {**dict.fromkeys(range(1, 451), 0), 1: 10, 2: 5, 100: 100, 300: "99.99"}
    return write_queue(
        tmp_path_factory.mktemp("chains"),
        balances,
        chain_transfers + near_limit_transfers,
    )


@pytest.mark.parametrize(
    ("folder", "block_rows"),
    [("sample", 10**6), ("awkward", 60), ("chains", 150), ("empty", 10)],
    indirect=["folder"],
)
def test_in_order_posting_matches_sequential_reference(
    spark, tmp_path, folder, block_rows
):
    outcomes, balances = post_transfers_sequentially(folder)
    for _ in ("first run", "second run"):
        result = collect_tuples(
            post_transfers_in_order(spark, folder, tmp_path, block_rows=block_rows)
        )
        assert len(result) == len(outcomes) and set(result) == outcomes
        assert (
            dict(
                collect_tuples(
                    TableStore(spark, tmp_path).read("bank_accounts"), "id", "balance"
                )
            )
            == balances
        )


@pytest.mark.parametrize(
    ("folder", "block_rows"),
    [
        ("sample", 10**6),
        ("sample", 5),
        ("awkward", 10),
        ("chains", 10**6),
        ("chains", 100),
        ("empty", 10),
    ],
    indirect=["folder"],
)
def test_settlement_matches_iterative_elimination(spark, folder, block_rows):
    result = collect_tuples(
        settle_funded_transfers(spark, folder, block_rows=block_rows),
        "request_id",
        "settled",
    )
    assert sorted(result) == sorted(settle_by_elimination(folder))


@pytest.mark.parametrize("seed", range(3))
def test_settlement_selects_largest_feasible_set(spark, tmp_path, seed):
    rng = random.Random(seed)
    transfers = [
        (rng.randint(1, 4), rng.randint(1, 4), rng.randint(1, 9)) for _ in range(16)
    ]
    folder = write_queue(tmp_path, {1: 0, 2: 3, 3: -2, 4: 6}, transfers)
    requests, balances, limits = read_queue(folder)
    queue_prefixes = (
        [queue[:length] for length in range(len(queue) + 1)]
        for queue in group_into_queues(requests).values()
    )
    candidates = (
        list(itertools.chain(*prefixes))
        for prefixes in itertools.product(*queue_prefixes)
    )
    largest_feasible = max(
        (
            candidate
            for candidate in candidates
            if not find_underfunded_senders(candidate, balances, limits)
        ),
        key=len,
    )
    settled_df = settle_funded_transfers(spark, folder).filter("settled")
    assert sorted(collect_tuples(settled_df, "request_id")) == sorted(
        row[:1] for row in largest_feasible
    )


def test_unfunded_cycle_settles_by_netting_but_not_in_order(spark, tmp_path):
    folder = write_queue(
        tmp_path, {1: 0, 2: 0, 3: 0}, [(1, 2, 50), (2, 3, 50), (3, 1, 50)]
    )
    assert (
        collect_tuples(settle_funded_transfers(spark, folder), "settled")
        == [(True,)] * 3
    )
    assert (
        collect_tuples(
            post_transfers_in_order(spark, folder), "outcome", "source_balance"
        )
        == [("rolled_back", 0)] * 3
    )


def record_blocks(monkeypatch, module):
    """Spy on the module's `independent_blocks`, which splits potentially underfunded transfers into blocks.

    Each call appends its row counts per (group, block) to the returned list.
    """
    calls, original = [], module.independent_blocks

    def record_call(*args):
        blocks_df = original(*args)
        calls.append(Counter(collect_tuples(blocks_df, "group", "block")))
        return blocks_df

    monkeypatch.setattr(module, "independent_blocks", record_call)
    return calls


def test_independent_chains_with_shared_payee_replay_in_one_parallel_step(
    spark, tmp_path, monkeypatch
):
    calls = record_blocks(monkeypatch, funding)
    chain_heads = range(100, 2100, 100)
    transfers = [
        (head + hop, head + hop + 1 if hop < 11 else 1, 100)
        for hop in range(12)
        for head in chain_heads
    ]
    folder = write_queue(
        tmp_path,
        {1: 0} | {source: 100 * (source in chain_heads) for source, _, _ in transfers},
        transfers,
    )
    assert (
        set(collect_tuples(post_transfers_in_order(spark, folder, block_rows=30)))
        == post_transfers_sequentially(folder)[0]
    )
    assert [[block for _, block in block_sizes] for block_sizes in calls] == [[0] * 20]


@pytest.mark.parametrize("length", [24, 240])
def test_chains_with_shuffled_ids_settle_in_one_iteration_regardless_of_length(
    spark, tmp_path, monkeypatch, length
):
    calls = record_blocks(monkeypatch, settlement)
    transfers = [
        (head + hop, head + hop + 1, 100)
        for head in range(0, 4000, 1000)
        for hop in range(length)
    ]
    random.Random(0).shuffle(transfers)
    folder = write_queue(tmp_path, dict.fromkeys(range(4000), 0) | {0: 100}, transfers)
    result = collect_tuples(
        settle_funded_transfers(spark, folder, block_rows=length),
        "request_id",
        "settled",
    )
    assert set(result) == settle_by_elimination(folder)
    assert [len(block_sizes) for block_sizes in calls] == [4]


def post_cash_sequentially(folder):
    columns = "line_id, outcome = 'loaded' AND amount > 0, account_id, type_id, amount, transaction_date"
    _, balances, limits = read_queue(folder)
    owners = dict(
        collect_tuples(run_sql(folder, "SELECT id, owner FROM bank_accounts"))
    )
    id_offsets = itertools.count(1)
    max_ids = get_max_ids(
        folder, "bank_transactions", "transaction_details", "audit_logs"
    )
    rows = []
    lines = collect_tuples(
        run_sql(folder, f"SELECT {columns} FROM {TRANSACTION_LINES} ORDER BY line_id")
    )
    for id, is_valid, account_id, type_id, amount, timestamp in lines:
        if not is_valid or type_id == 3:
            rows.append((id, "skipped" if is_valid else "invalid", *[None] * 11))
        elif type_id == 1 and balances[account_id] - amount < -limits[account_id]:
            rows.append(
                (
                    id,
                    "rolled_back",
                    account_id,
                    amount,
                    timestamp,
                    balances[account_id],
                    *[None] * 7,
                )
            )
        else:
            kind, rate, sign = (
                ("withdrawal", 1, -1) if type_id == 1 else ("deposit", None, 1)
            )
            balances[account_id] += sign * amount
            id_offset = next(id_offsets)
            posting_fields = (
                *(max_id + id_offset for max_id in max_ids),
                kind,
                rate,
                owners[account_id],
                kind.upper(),
            )
            rows.append(
                (
                    id,
                    "committed",
                    account_id,
                    amount,
                    timestamp,
                    balances[account_id],
                    *posting_fields,
                )
            )
    return rows, balances


def make_transaction_line(id, type_id, amount):
    payload = json.dumps({"account_id": 1, "type_id": type_id, "amount": amount})
    return line(
        id, "bank_transactions", payload, received_at=NOON + timedelta(seconds=id)
    )


@pytest.fixture(scope="module")
def hovering(tmp_path_factory):
    rng = random.Random(3)
    lines = [
        make_transaction_line(id, rng.choice([1, 1, 2]), rng.randint(1, 9))
        for id in range(200)
    ]
    accounts = [make_account(1, overdrawn_limit=5)]
    return write_ledger(
        tmp_path_factory.mktemp("hovering"), bank_accounts=accounts, load_rows=lines
    )


@pytest.mark.parametrize(
    ("folder", "block_rows"),
    [("sample", 10**6), ("awkward", 60), ("hovering", 50), ("empty", 10)],
    indirect=["folder"],
)
def test_cash_posting_matches_sequential_reference(spark, tmp_path, folder, block_rows):
    rows, balances = post_cash_sequentially(folder)
    assert (
        sorted(
            collect_tuples(
                post_cash_operations(spark, folder, tmp_path, block_rows=block_rows)
            )
        )
        == rows
    )
    assert (
        dict(
            collect_tuples(
                TableStore(spark, tmp_path).read("bank_accounts"), "id", "balance"
            )
        )
        == balances
    )


def test_balance_checked_postings_recover_from_crash_with_consistent_ledger(
    spark, tmp_path
):
    source = tmp_path / "source"
    output = tmp_path / "output"
    write_ledger(
        source,
        bank_users=[make_user(1)],
        bank_accounts=[make_account(1), make_account(2)],
        load_rows=[
            make_transaction_line(1, 1, 5),
            make_transaction_line(2, 2, 50),
            make_transaction_line(3, 1, 20),
            make_transaction_line(4, 3, 7),
            make_transaction_line(5, 2, 0),
        ],
        transfer_requests=[
            make_transfer_request(1, 1, 2, 31),
            make_transfer_request(2, 1, 2, 30),
        ],
    )

    def crash_twice_and_recover(job):
        for crash_after in (False, True):
            with stopping_at(1, crash_after), pytest.raises(Stop):
                job(spark, source, output)
        return [row[1] for row in sorted(collect_tuples(job(spark, source, output)))]

    outcomes = crash_twice_and_recover(post_cash_operations)
    assert outcomes == ["rolled_back", "committed", "committed", "skipped", "invalid"]
    assert (
        collect_tuples(
            reconcile_transaction_details(spark, TableStore(spark, output).ledger()),
            "status",
        )
        == [("ok",)] * 2
    )
    assert crash_twice_and_recover(post_transfers_in_order) == [
        "rolled_back",
        "committed",
    ]
    assert (
        collect_tuples(
            reconcile_audit(spark, TableStore(spark, output).ledger()), "status"
        )
        == [("by_owner",)] * 3
    )
    assert sorted(collect_tuples(apply_balance_deltas(spark, source, output))) == [
        (1, 0, 1, -7, -7),
        (2, 30, 0, 0, 30),
    ]
