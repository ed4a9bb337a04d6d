"""Pseudonymised exports and the comparison of both user topics."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from rivulet.functions.pseudonyms import pseudonym
from rivulet.operators.documents import publish_documents
from rivulet.operators.players import current_profiles
from rivulet.plans import payments
from tests.helpers import spark_rows


def test_pseudonyms_are_keyed_digests(spark):
    texts = ["", "9990000001", " 9990000001", "é", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    for secret in ("s", "long secret " * 20):
        found = [r[0] for r in rows.select(pseudonym(F.col("t"), secret)).collect()]
        assert found == [None if t is None else hmac.new(secret.encode(), t.encode(), hashlib.sha256).hexdigest() for t in texts]
    with pytest.raises(ValueError):
        pseudonym(F.col("t"), "")


def test_export_hides_names_and_accounts(spark, sf):
    plain = {(r.partition, r.offset): r for r in payments.payment_routing_exactly_once(spark, sf).collect()}
    found = payments.payment_pseudonym_export(spark, sf, "made up for the test").collect()
    token = lambda t: hmac.new(b"made up for the test", t.encode(), hashlib.sha256).hexdigest()
    assert len(found) == len(plain)
    for r in found:
        p = plain[r.partition, r.offset]
        assert (r.Amount, r.Ledger, r.name_token, r.debit_token, r.credit_token) == (
            p.Amount, p.Ledger, token(p.Name), token(p.DebitAccountNumber), token(p.CreditAccountNumber))
    other = payments.payment_pseudonym_export(spark, sf)
    assert not {r.name_token for r in found} & {r.name_token for r in other.collect()}


def test_profiles_of_players_without_dates_or_assessments(spark):
    """Made-up players; two share an id, one line is repeated."""
    players = spark.createDataFrame([(1, "a", 7), (2, "b", 7), (1, "a", 7), (3, "c", None), (4, "d", 9)], "Id int, PlayerName string, Player_Fifa_Id int")
    rows = [(1, 7, None, 50), (2, 7, "2010", None), (3, 7, "2009", 80), (4, None, "2011", 99), (5, 7, "2010", 60)]
    attributes = spark.createDataFrame(
        [(i, k, d, r, 1, "left", 2) for i, k, d, r in rows],
        "id bigint, player_fifa_api_id int, date string, overall_rating int, potential int, preferred_foot string, sprint_speed int")
    found = current_profiles(players, attributes).select("Id", "assessments", "attr_id", "rating_change", "best_rating")
    assert spark_rows(found) == {(1, 4, 5, None, 80): 1, (2, 4, 5, None, 80): 1, (3, 0, None, None, None): 1, (4, 0, None, None, None): 1}


def test_published_documents_keep_their_numbers(spark):
    docs = {"a": '{"n": 1E400,\r\n  "t": "x\\n y"}', "b": "[" + "1" * 45 + ",\n\t2]", "c": '{"n": 12345678901234567.25}'}
    rows = spark.createDataFrame(list(docs.items()), "file_path string, content string")
    assert {r.file_path: r.value for r in publish_documents(rows).collect()} == {
        "a": '{"n": 1E400,"t": "x\\n y"}', "b": "[" + "1" * 45 + ",2]", "c": '{"n":12345678901234567.25}'}
