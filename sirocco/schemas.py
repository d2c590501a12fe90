"""Processed table contracts: columns, types, layouts and comments.

Every processed table ends with the six audit columns. Layouts:
  day(ts)            a derived ``<ts>_day`` DATE partition column
  month(ts)          a derived ``<ts>_month`` DATE partition column (first day)
  identity(col)      partition by the column itself
  bucket(col, n)     n hash buckets on the column
"""

from __future__ import annotations

from dataclasses import dataclass, field

AUDIT_COLUMNS = [
    ("first_seen_date", "timestamp_ntz"),
    ("ingestion_date", "timestamp_ntz"),
    ("transformation_date", "timestamp_ntz"),
    ("source_system", "string"),
    ("is_valid", "boolean"),
    ("comment", "string"),
]

ERROR_COLUMNS = [
    ("database_name", "string"),
    ("collection_name", "string"),
    ("record_id", "string"),
    ("error_message", "string"),
]


@dataclass(frozen=True)
class TableSpec:
    name: str
    business: list[tuple[str, str]]
    comment: str
    partition_days: tuple[str, ...] = ()
    partition_months: tuple[str, ...] = ()
    partition_identity: tuple[str, ...] = ()
    buckets: tuple[str, int] | None = None
    column_comments: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[tuple[str, str]]:
        return self.business + AUDIT_COLUMNS

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def partition_columns(self) -> list[str]:
        return (
            [f"{c}_day" for c in self.partition_days]
            + [f"{c}_month" for c in self.partition_months]
            + list(self.partition_identity)
        )

    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)


_S = "string"
_TS = "timestamp_ntz"
_D = "double"

TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in [
        TableSpec(
            "roles",
            [("id", _S), ("id_user", _S), ("role", _S), ("parent_id", _S)],
            "Payment-app hierarchy members: user, role and parent.",
        ),
        TableSpec(
            "activation",
            [("id", _S), ("sim_id", _S), ("agent_id", _S), ("customer_id", _S), ("mvno_id", _S),
             ("created_at", _TS), ("shop_name", _S)],
            "SIM activations at point-of-sale shops.",
            partition_days=("created_at",),
            partition_identity=("shop_name",),
        ),
        TableSpec(
            "bundle_price_history",
            [("bundleid", _S), ("price", _D), ("start_date", _TS), ("end_date", _TS)],
            "Bundle price validity intervals; join on bundleid (the bundle document id) "
            "and start_date <= t < end_date to price a top-up.",
        ),
        TableSpec(
            "bundles",
            [("id", _S), ("name", _S), ("bundleid", _S), ("data_amount_gb", _D),
             ("voice_amount_minutes", _D), ("sms_amount", "int"), ("validity_days", "int"),
             ("created_at", _TS)],
            "Bundle catalog; prices are in bundle_price_history.",
        ),
        TableSpec(
            "customers",
            [("id", _S), ("dob", _TS), ("pob", _S), ("address", _S), ("arta_id", _D), ("cin", _S),
             ("cin_recto_path", _S), ("cin_verso_path", _S), ("city", _S), ("creation_date", _TS),
             ("email", _S), ("first_name", _S), ("gender", _S), ("issue_date", _TS), ("job", _S),
             ("last_name", _S), ("mvno_id", _D), ("passport", _S), ("passport_path", _S),
             ("postal_code", _S), ("region", _S)],
            "Point-of-sale customer identities.",
            buckets=("id", 16),
        ),
        TableSpec("mvnos", [("id", _S), ("name", _S)], "Virtual network operators."),
        TableSpec(
            "paiement",
            [("id", _S), ("commercial_id", _S), ("franchise_id", _S), ("transaction_id", _S),
             ("amount", _D), ("created_at", _TS)],
            "Payments that settle credit transfers.",
            partition_days=("created_at",),
        ),
        TableSpec(
            "portability",
            [("id", _S), ("sim_id", _S), ("created_at", _TS), ("agent_id", _S), ("old_number", _S),
             ("code_rio", _S), ("current_operator", _S), ("customer_id", _S), ("mvno_id", _S)],
            "Number port-ins at point-of-sale shops.",
            partition_days=("created_at",),
        ),
        TableSpec(
            "sellers",
            [("id", _S), ("name", _S), ("role", _S), ("parent_id", _S), ("shop_name", _S),
             ("joined_at", _TS)],
            "Sellers of both apps: agents, resellers and the payment-app hierarchy.",
        ),
        TableSpec(
            "shops",
            [("id", _S), ("name", _S), ("owner", _S), ("reseller_id", _S), ("latitude", _D),
             ("longitude", _D), ("adresse", _S), ("created_at", _S), ("phone", _S),
             ("gouvernorat", _S), ("status", _S)],
            "Point-of-sale shops.",
        ),
        TableSpec(
            "sims",
            [("id", _S), ("iccid", _S), ("sn", _S), ("msisdn", _S), ("imsi", _S), ("mvno_id", _S),
             ("activation_date", _TS), ("customer_id", _S)],
            "SIM cards of both apps.",
            partition_months=("activation_date",),
            buckets=("id", 16),
        ),
        TableSpec(
            "topupbundles",
            [("id", _S), ("retailer_id", _S), ("sim_id", _S), ("msisdn", _S), ("sn", _S),
             ("bundle_id", _S), ("shop_name", _S), ("mvno_id", _S), ("created_at", _TS)],
            "Bundle top-ups; price them with bundle_price_history.",
            partition_days=("created_at",),
            partition_identity=("shop_name",),
        ),
        TableSpec(
            "topuplights",
            [("id", _S), ("retailer_id", _S), ("sim_id", _S), ("msisdn", _S), ("sn", _S),
             ("shop_name", _S), ("mvno_id", _S), ("created_at", _TS), ("amount", _D)],
            "Airtime top-ups.",
            partition_days=("created_at",),
            partition_identity=("shop_name",),
        ),
        TableSpec(
            "transactions",
            [("id", _S), ("sender_id", _S), ("recipient_id", _S), ("transaction_amount", _D),
             ("status", _S), ("created_at", _TS)],
            "Credit transfers down the seller hierarchy.",
            partition_days=("created_at",),
        ),
        TableSpec(
            "users",
            [("id", _S), ("name", _S), ("shop_name", _S), ("joined_at", _TS)],
            "Payment-app users.",
        ),
    ]
}

# Derived table: sellers with shop names inherited from the nearest named ancestor.
SELLERS_UPDATED = TableSpec(
    "sellers_updated",
    TABLES["sellers"].business,
    "Sellers with shop names inherited from the nearest named ancestor.",
)

ALL_TABLES: dict[str, TableSpec] = {**TABLES, "sellers_updated": SELLERS_UPDATED}
