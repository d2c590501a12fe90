"""Loads with a function of the user's own, on made-up contracts."""

import pytest
from helpers import landing_frame, source_for
from pyspark.sql import functions as F

from sirocco.plans.loader import Loader
from sirocco.plans.user_transform import contracts_by_status, load_with
from sirocco.session import scratch_dir
from sirocco.sinks import tables


@pytest.fixture
def target(spark, request):
    name, warehouse = f"own_{abs(hash(request.node.name))}", scratch_dir(spark, "own-transform")
    tables.create_namespace(spark, name, warehouse)
    return name, warehouse


def contracts(spark):
    docs = [{"_id": "a", "Status": "signed", "SIM": "s1"}, {"_id": "b", "Status": "Signed"}, {"_id": "c", "Status": 1}, 5]
    return Loader(spark, docs_source=source_for(landing_frame(spark, "pos_db", "contracts", docs)))


def fail_at_once(docs):
    return None.missing


def fail_later(docs):
    return {"kept": docs.select("doc"), "broken": docs.select(F.raise_error(F.lit("no such status")).alias("x"))}


def test_each_output_has_its_table(spark, target):
    written = load_with(contracts(spark), "pos_db", "contracts", contracts_by_status, *target)
    ids = {name: {r["id"] for r in spark.table(f"{target[0]}.{name}").collect()} for name in written}
    assert ids == {"signed_contracts": {"a"}, "open_contracts": {"b", "c"}}


@pytest.mark.parametrize("transform, message", [(fail_at_once, "missing"), (fail_later, "no such status")])
def test_any_failure_keeps_the_input(spark, target, transform, message):
    assert load_with(contracts(spark), "pos_db", "contracts", transform, *target) == {}
    kept = spark.read.json(f"{target[1]}/_failed/contracts").collect()
    assert len(kept) == 3 and all(message in r["error"] for r in kept)
    assert not spark.catalog.tableExists(f"{target[0]}.kept")
