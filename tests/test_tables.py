"""Result tables: refusing to overwrite, exact CSV round trips, and the offline job."""

import pytest

from conftest import folder
from reelrank.operators import similarity as S
from reelrank.plans import batch, inputs as I
from reelrank.sources import tables as TB


def test_publish_refuses_to_overwrite_unless_asked(spark, tmp_path):
    target = str(tmp_path / "similar")
    first = batch.publish_similar_items(spark, folder("sf0.001"), location=target)
    n = first.count()
    with pytest.raises(Exception):
        batch.publish_similar_items(spark, folder("sf0.001"), location=target)
    assert TB.read_table(spark, target, TB.SIMILAR_ITEMS_SCHEMA).count() == n
    again = batch.publish_similar_items(spark, folder("sf0.001"), location=target, mode="overwrite")
    assert again.count() == n


def test_csv_export_reads_back_the_same_doubles(spark, tmp_path):
    sims = S.similar_items(I.table(spark, folder("sf0.001"), "movie_factors"), k=10).persist()
    back = batch.export_similar_csv(spark, folder("sf0.001"), location=str(tmp_path / "csv"))
    assert back.exceptAll(sims).count() == 0 and sims.exceptAll(back).count() == 0
    header = spark.read.text(str(tmp_path / "csv")).first()["value"]
    assert header == "mid,sim_id,similarity,rank"


def test_parsing_writes_the_quarantine_table(spark, tmp_path):
    target = str(tmp_path / "quarantine")
    accepted = batch.parse_event_lines(spark, folder("sf0.001"), quarantine=target)
    quarantined = spark.read.parquet(target)
    lines = I.rating_lines(spark, folder("sf0.001"))
    assert accepted.count() + quarantined.count() == lines.count()
    assert quarantined.join(accepted, "msg_id").count() == 0
    assert set(quarantined.columns) == {"msg_id", "value", "reason"}
