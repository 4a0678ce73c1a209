"""Tests that the cost of an incremental load scales with batch size, not target table size."""

import uuid
from contextlib import contextmanager

import pytest

from docloom.customers import tables as t
from docloom.customers.documents import COLLECTIONS
from docloom.customers.model import CUSTOMERS
from docloom.plans.free_ids import IdBounds
from docloom.plans.loader import import_collections
from docloom.plans.writes import insert_missing, merge_into
from docloom.runtime.scratch import materialize
from docloom.runtime.session import changed_settings
from docloom.sources.literals import literal_rows
from docloom.streaming import customers
from docloom.words.model import WORDS
from tests.samples import collection, make_customer_document
from tests.support import rows, create_table_df

STORED_ROW_COUNT = 50_000
# Synthetic email address.
EMAIL = {"EmailAddress": "new@example.test", "StartDate": "2020-01-01"}


@contextmanager
def without_shuffling_a_table(spark):
    """Assert that the enclosed jobs shuffle fewer records than 1% of the stored row count.

    The broadcast threshold is lowered so that stored tables are too large to broadcast.
    """
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
            yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = [
        status_store.lastStageAttempt(stage_id)
        for job in jobs
        for stage_id in job.stageIds
    ]
    assert (
        0
        < sum(stage.shuffleWriteRecords() for stage in stages)
        < STORED_ROW_COUNT / 100
    )


def create_stored_emails_df(spark):
    columns = "id AS email_id", "id AS person_id", "md5(string(id)) AS email_address"
    return t.EMAIL_ADDRESS.complete(spark.range(STORED_ROW_COUNT).selectExpr(*columns))


def create_collections_df(spark, person_id):
    records = [
        collection(
            person_id, person_id, [make_customer_document(EmailAddresses=[EMAIL])]
        )
    ]
    return create_table_df(spark, COLLECTIONS, records)


@pytest.mark.parametrize("write", [merge_into, insert_missing])
def test_word_writes_do_not_shuffle_target_table(spark, warehouse, write):
    target_table = warehouse.open(WORDS)
    target_table.append(
        spark.range(STORED_ROW_COUNT).selectExpr("id number", "'w' word", "'R' region")
    )
    with without_shuffling_a_table(spark):
        write(
            target_table,
            literal_rows(spark, [(1, "w", "R"), (1, "new", "S")], WORDS.schema),
        )
    assert target_table.read().count() == STORED_ROW_COUNT + 1


def test_contact_alerts_do_not_shuffle_stored_contacts(spark, warehouse, monkeypatch):
    tables = {
        table.name: create_table_df(spark, table, [])
        for table in (t.CREDIT_CARD, t.PHONE)
    }
    tables[t.EMAIL_ADDRESS.name] = materialize(create_stored_emails_df(spark))
    monkeypatch.setattr(
        customers, "start", lambda batch_df, _, __, handle, ___: handle(batch_df, {})
    )
    with without_shuffling_a_table(spark):
        customers.start_contact_alerts(
            create_collections_df(spark, 7), tables, warehouse
        )
    assert rows(warehouse.read(customers.NEW_CONTACTS)) == {
        (7, "email", "new@example.test"): 1
    }


def test_import_caches_id_bounds_until_another_job_modifies_table(spark, warehouse):
    def load_id_bounds():
        return IdBounds(
            {"email_address": warehouse.open(t.EMAIL_ADDRESS)}, ["email_address"]
        )

    warehouse.open(t.EMAIL_ADDRESS).append(create_stored_emails_df(spark))
    with without_shuffling_a_table(spark):
        inserted = import_collections(
            CUSTOMERS.only(t.EMAIL_ADDRESS), create_collections_df(spark, 7), warehouse
        )
    cached_bounds = load_id_bounds()
    new_id = inserted["email_address"].first().email_id
    assert not cached_bounds.scanned
    assert cached_bounds.first("email_address") > new_id >= STORED_ROW_COUNT
    external_df = create_table_df(spark, t.EMAIL_ADDRESS, [{"email_id": 10**9}])
    warehouse.open(t.EMAIL_ADDRESS).append(external_df)
    assert load_id_bounds().first("email_address") == 10**9 + 1
