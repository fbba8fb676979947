"""Catalogue requests: registering carriers and products, defining rules.

Requests are taken in submission order.  A name is refused when it repeats a
stored name, or the name of an earlier *accepted* request, ignoring case and
trailing spaces.  Accepted rows get ids above the stored maximum in request
order.  Nothing stored is ever updated or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecard.functions.keys import name_key
from ratecard.functions.sequence import earliest_per_key, ordered_rank

NAME_LIMIT = 30
DESCRIPTION_LIMIT = 128
VALUE_LIMIT = 64
KIND_ID = {"vendor": "i_vendor", "product": "i_product"}


def judge_registrations(registrations: DataFrame, stored: DataFrame, kind: str) -> DataFrame:
    """Registrations of one kind with ``reason`` (null when accepted).

    Reasons, the first that applies: name_too_long, bad_description,
    duplicate_stored, duplicate_request.
    """
    reqs = registrations.where(F.col("kind") == kind).withColumn("__key", name_key("name"))
    stored_keys = stored.select(name_key("name").alias("__key")).distinct().withColumn("__stored", F.lit(True))
    reqs = reqs.join(stored_keys, "__key", "left")
    pre = (
        F.when(F.length("name") > NAME_LIMIT, "name_too_long")
        .when(F.col("description").isNull() | (F.length("description") > DESCRIPTION_LIMIT), "bad_description")
        .when(F.col("__stored").isNotNull(), "duplicate_stored")
    )
    reqs = reqs.withColumn("__pre", pre)
    # Among eligible requests with one name, the earliest is accepted.
    reqs = earliest_per_key(reqs, ["__key"], ["submitted_at"], "reg_id", F.col("__pre").isNull(), "__winner")
    reason = F.coalesce(F.col("__pre"), F.when(F.col("reg_id") != F.col("__winner"), F.lit("duplicate_request")))
    return reqs.select("reg_id", "kind", "name", "description", "submitted_at", reason.alias("reason"))


def register(registrations: DataFrame, stored: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Returns (table after the additions, refused requests with reason)."""
    id_col = KIND_ID[kind]
    judged = judge_registrations(registrations, stored, kind)
    accepted = judged.where(F.col("reason").isNull())
    max_id = stored.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("__max"))
    ranked = ordered_rank(
        accepted, order_cols=["submitted_at", "reg_id"], bucket_cols=[F.to_date("submitted_at")], output="__k"
    ).crossJoin(F.broadcast(max_id))
    added = ranked.select((F.col("__max") + F.col("__k")).alias(id_col), "name", "description")
    table = stored.select(id_col, "name", "description").unionByName(added)
    refused = judged.where(F.col("reason").isNotNull()).select("reg_id", "kind", "name", "reason")
    return table, refused


def register_vendors(registrations: DataFrame, carriers: DataFrame) -> tuple[DataFrame, DataFrame]:
    return register(registrations, carriers, "vendor")


def register_products(registrations: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    return register(registrations, products, "product")


def registration_rejects(registrations: DataFrame, carriers: DataFrame, products: DataFrame) -> DataFrame:
    return register_vendors(registrations, carriers)[1].unionByName(register_products(registrations, products)[1])


def _lookup(table: DataFrame, id_col: str, as_col: str) -> DataFrame:
    return table.select(name_key("name").alias(f"__k_{as_col}"), F.col(id_col).alias(as_col))


def resolve_rules(rule_specs: DataFrame, products: DataFrame, dest_groups: DataFrame, charge_types: DataFrame, carriers: DataFrame) -> DataFrame:
    """Each rule spec with its four names turned into ids (null when unmatched).

    ``products`` and ``carriers`` are the tables after registration.  Keeps the
    spec's ``value`` and ``submitted_at``.
    """
    s = rule_specs.select(
        "spec_id",
        "value",
        "submitted_at",
        name_key("product").alias("__k_i_product"),
        name_key("group_name").alias("__k_i_group"),
        name_key("charge_type_name").alias("__k_i_charge_type"),
        name_key("vendor").alias("__k_i_vendor"),
    )
    for table, id_col, as_col in (
        (products, "i_product", "i_product"),
        (dest_groups, "i_group", "i_group"),
        (charge_types, "i_charge_type", "i_charge_type"),
        (carriers, "i_vendor", "i_vendor"),
    ):
        s = s.join(_lookup(table, id_col, as_col), f"__k_{as_col}", "left").drop(f"__k_{as_col}")
    resolved = (
        F.col("i_product").isNotNull()
        & F.col("i_group").isNotNull()
        & F.col("i_charge_type").isNotNull()
        & F.col("i_vendor").isNotNull()
    )
    return s.select("spec_id", "i_product", "i_group", "i_charge_type", "i_vendor", resolved.alias("resolved"), "value", "submitted_at")


def judge_rule_specs(resolved_specs: DataFrame, product_defs: DataFrame) -> DataFrame:
    """Resolved specs with ``reason`` (null when the spec stores a rule)."""
    stored = product_defs.select("i_product", "i_group").distinct().withColumn("__stored", F.lit(True))
    s = resolved_specs.join(stored, ["i_product", "i_group"], "left")
    pre = (
        F.when(F.col("i_product").isNull(), "unknown_product")
        .when(F.col("i_group").isNull(), "unknown_group")
        .when(F.col("i_charge_type").isNull(), "unknown_charge_type")
        .when(F.col("i_vendor").isNull(), "unknown_vendor")
        .when(F.col("value").isNull() | (F.length("value") > VALUE_LIMIT), "bad_value")
        .when(F.col("__stored").isNotNull(), "duplicate_rule")
    )
    s = s.withColumn("__pre", pre)
    # Among eligible specs for one product and group, the earliest stores its rule.
    s = earliest_per_key(s, ["i_product", "i_group"], ["submitted_at"], "spec_id", F.col("__pre").isNull(), "__winner")
    reason = F.coalesce(F.col("__pre"), F.when(F.col("spec_id") != F.col("__winner"), F.lit("duplicate_rule")))
    return s.withColumn("reason", reason).drop("__pre", "__winner", "__stored")


def define_products(judged_specs: DataFrame, product_defs: DataFrame) -> DataFrame:
    """Stored rules plus the rules the accepted specs add."""
    added = judged_specs.where(F.col("reason").isNull()).select(
        "i_product", "i_group", "value", F.col("i_charge_type").alias("charge_type"), "i_vendor"
    )
    return product_defs.select("i_product", "i_group", "value", "charge_type", "i_vendor").unionByName(added)


def rule_rejects(judged_specs: DataFrame) -> DataFrame:
    return judged_specs.where(F.col("reason").isNotNull()).select("spec_id", "reason")
