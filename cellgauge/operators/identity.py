"""Identity resolution: match audience recipients to user accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, stack

from cellgauge.functions.identifiers import blank_to_null, folded_email
from cellgauge.operators.skew import salted_join, salted_lookup
from cellgauge.runtime import broadcast_if_small, collect_small, materialize
from cellgauge.sources.schemas import IDENTIFIER_TYPES

# Maps each audience identifier to the `users` column it is joined on.
ACCOUNT_COLUMNS = {
    "prospect_id": "internal_marketing_prospect_id",
    "external_id": "external_id",
    "email": "email",
}

_LOOKUP_KEYS = ["lookup", "route"]


def get_known_user_ids(users: DataFrame) -> DataFrame:
    """Return the distinct `user_id` values of all accounts."""
    return _select_accounts(users).select("user_id").distinct()


def build_account_lookup(users: DataFrame, identifier: str) -> DataFrame:
    """Return the distinct `(identifier, user_id)` pairs of accounts where `identifier` is not null."""
    return (
        _select_accounts(users)
        .filter(col(identifier).isNotNull())
        .select(identifier, "user_id")
        .distinct()
    )


def preferred_identifier() -> Column:
    """Return an aggregate expression naming the highest-priority identifier with any non-null value, or null."""
    return coalesce(
        *(expr(f"IF(count({name}) > 0, '{name}', NULL)") for name in IDENTIFIER_TYPES)
    )


def choose_identifiers(audiences: DataFrame) -> DataFrame:
    """Return `(campaign, matched_on)`: the single identifier used to match each campaign's recipients."""
    return broadcast_if_small(
        audiences.groupBy("campaign").agg(preferred_identifier().alias("matched_on"))
    )


def resolve_users(
    audiences: DataFrame,
    users: DataFrame,
    campaign_identifiers: DataFrame | None = None,
) -> DataFrame:
    """Populate `user_id` using one identifier per campaign, recorded in the new `matched_on` column.

    Matching is exact. A recipient gets one row per matching account, or a single row with a null `user_id`
    if unmatched. Campaigns keyed by user id pass through without a shuffle; those with no identifier are dropped.
    """
    campaign_identifiers = (
        choose_identifiers(audiences)
        if campaign_identifiers is None
        else campaign_identifiers
    )
    used_identifiers = {
        row.matched_on for row in collect_small(campaign_identifiers, "campaigns")
    }
    match_keys = {
        name: key_expr
        for name, key_expr in _exact_match_keys().items()
        if name in used_identifiers
    }
    recipients = audiences.join(campaign_identifiers, "campaign").filter(
        "matched_on IS NOT NULL"
    )
    if not match_keys:
        return recipients.select(*audiences.columns, "matched_on")

    when_clauses = " ".join(f"WHEN '{name}' THEN STRING({name})" for name in match_keys)
    keyed_recipients = recipients.selectExpr(
        "*", "matched_on AS route", f"CASE matched_on {when_clauses} END AS lookup"
    )
    to_resolve = keyed_recipients.filter("lookup IS NOT NULL").drop("user_id")
    account_keys = _explode_lookup_keys(_select_accounts(users), match_keys, "user_id")
    # Adding the unmatched keys to the lookup table makes this an inner join, which can be salted on whichever side is skewed.
    unmatched_keys = (
        to_resolve.select(*_LOOKUP_KEYS)
        .distinct()
        .join(account_keys.select(*_LOOKUP_KEYS).distinct(), _LOOKUP_KEYS, "left_anti")
    )
    lookup_table = account_keys.distinct().unionByName(
        unmatched_keys, allowMissingColumns=True
    )
    resolved = salted_join(
        to_resolve, lookup_table, _LOOKUP_KEYS, like=(to_resolve, account_keys)
    )
    return (
        keyed_recipients.filter("lookup IS NULL")
        .unionByName(resolved)
        .select(*audiences.columns, "matched_on")
    )


def compute_match_rates(audiences: DataFrame, users: DataFrame) -> DataFrame:
    """Count, per campaign and identifier, the audience values that match an account and those that match several."""
    audience_keys = _explode_lookup_keys(
        audiences, _exact_match_keys(), "campaign"
    ).distinct()
    account_keys = materialize(
        _explode_lookup_keys(
            _select_accounts(users), _exact_match_keys(), "user_id"
        ).distinct(),
        "directory",
    )
    accounts_per_key = audience_keys.join(
        account_keys.groupBy(*_LOOKUP_KEYS).agg(count("*").alias("accounts")),
        _LOOKUP_KEYS,
        "left",
    )
    matched_users = (
        salted_lookup(account_keys, audience_keys, _LOOKUP_KEYS)
        .select("user_id", "campaign", "route")
        .distinct()
    )
    return (
        accounts_per_key.unionByName(matched_users, allowMissingColumns=True)
        .groupBy("campaign", col("route").alias("identifier_name"))
        .agg(
            expr("count(lookup) AS listed_values"),
            expr("count(accounts) AS matched_values"),
            expr("count_if(accounts > 1) AS ambiguous_values"),
            expr("count(user_id) AS users_reached"),
        )
        .withColumn("match_rate", expr("matched_values / listed_values"))
    )


def recover_users(audiences: DataFrame, users: DataFrame) -> DataFrame:
    """Run fallback matching for each distinct recipient without a `user_id`.

    Match keys are tried in priority order, and the first that matches exactly one account is used. If there
    is no unique match, `matched_on` is `ambiguous` when some key matched several accounts, else `none`.
    """
    match_keys = {**_exact_match_keys(), "folded_email": folded_email("email")}
    match_keys = {
        name: blank_to_null(key_expr) for name, key_expr in match_keys.items()
    }
    accounts_by_key = _explode_lookup_keys(
        _select_accounts(users), match_keys, "user_id"
    ).groupBy(*_LOOKUP_KEYS)
    lookup_table = accounts_by_key.agg(
        F.min("user_id").alias("lowest"), F.max("user_id").alias("highest")
    )

    recipient_cols = ["campaign", "target_name", *ACCOUNT_COLUMNS]
    unresolved = audiences.filter("user_id IS NULL").select(*recipient_cols)
    matches = salted_lookup(
        _explode_lookup_keys(unresolved, match_keys, *recipient_cols),
        lookup_table,
        _LOOKUP_KEYS,
    )
    unique_match_aggs = [
        expr(
            f"max(IF(route = '{name}' AND lowest = highest, lowest, NULL)) AS by_{name}"
        )
        for name in match_keys
    ]
    when_clauses = " ".join(
        f"WHEN by_{name} IS NOT NULL THEN '{name}'" for name in match_keys
    )
    return (
        unresolved.unionByName(matches, allowMissingColumns=True)
        .groupBy(*recipient_cols)
        .agg(count("lowest").alias("hits"), *unique_match_aggs)
        .selectExpr(
            *recipient_cols,
            f"coalesce({', '.join(f'by_{name}' for name in match_keys)}) AS user_id",
            f"CASE {when_clauses} WHEN hits > 0 THEN 'ambiguous' ELSE 'none' END AS matched_on",
        )
    )


def _select_accounts(users: DataFrame) -> DataFrame:
    """Select users that have an account, renaming identifier columns to match the send list schema."""
    aliased_cols = [
        f"{column} AS {identifier}" for identifier, column in ACCOUNT_COLUMNS.items()
    ]
    return users.filter("internal_user_id IS NOT NULL").selectExpr(
        "internal_user_id AS user_id", *aliased_cols
    )


def _exact_match_keys() -> dict[str, Column]:
    return {name: expr(f"STRING({name})") for name in ACCOUNT_COLUMNS}


def _explode_lookup_keys(
    df: DataFrame, match_keys: dict[str, Column], *keep_cols: str
) -> DataFrame:
    """Unpivot to one row per input row and non-null match key, so that a single join covers all key types."""
    stack_args = [
        arg for name, key_expr in match_keys.items() for arg in (key_expr, lit(name))
    ]
    return df.select(
        *keep_cols, stack(lit(len(match_keys)), *stack_args).alias(*_LOOKUP_KEYS)
    ).filter("lookup IS NOT NULL")
