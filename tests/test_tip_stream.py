"""Tips predicted on the stream equal those predicted for a table of the same rides."""

import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import data_dir
from tripflow.plans import tip_model
from tripflow.session import run_dir
from tripflow.sources.tables import load_table
from tripflow.streaming import enrich


def test_scores_match_the_table_and_survive_a_restart(spark, tmp_path):
    model = tip_model.stored_or_trained(spark, data_dir("sf0.001"))
    messages = pq.read_table(f"{data_dir('sf0.001')}/ride_messages.parquet")
    root, half = run_dir(spark, "scores"), messages.num_rows // 2
    for k in range(2):
        pq.write_table(messages.slice(k * half, half if k == 0 else None), tmp_path / f"ride_messages-{k}.parquet")
        source = enrich.msg.topic(enrich.msg.read_message_files(spark, str(tmp_path)), "rides")
        scored = enrich._appended(enrich.scored_rides(source, model), root)
    rides = load_table(spark, data_dir("sf0.001"), "ride_messages").filter("topic = 'rides'")
    fare = F.get_json_object(F.col("value").cast("string"), "$.fare_amount").try_cast("double")
    assert scored.select("partition", "offset").distinct().count() == scored.count() == rides.filter(fare != 0).count()
    again = tip_model.predict(model, scored.select(*tip_model.FEATURES).distinct())
    expected = {tuple(r)[:-1]: r.predicted_tip_amount for r in again.collect()}
    for r in scored.collect():
        assert math.isclose(r.predicted_tip_amount, expected[tuple(r[c] for c in tip_model.FEATURES)], rel_tol=1e-9)


def test_numbers_sent_as_text_and_unknown_values(spark):
    model = tip_model.stored_or_trained(spark, data_dir("sf0.001"))
    # Made up for the test: one ride sent in three ways, one without its fields, and two without a fare.
    values = ['{"fare_amount": 10, "PULocationID": 138, "passenger_count": 1}', '{"fare_amount": "10.0", "PULocationID": "138", "passenger_count": 1.0}',
              '{"fare_amount": 10.0, "PULocationID": 138.0, "passenger_count": "1"}', '{"fare_amount": -3, "PULocationID": 99999, "payment_type": "x"}',
              '{"fare_amount": 0}', '{}', "{"]
    rides = spark.createDataFrame([(0, k, v.encode()) for k, v in enumerate(values)], "partition int, offset long, value binary")
    found = {r.offset: r for r in enrich.scored_rides(rides, model).collect()}
    assert sorted(found) == [0, 1, 2, 3] and all(r.predicted_tip_amount is not None for r in found.values())
    assert found[0][2:] == found[1][2:] == found[2][2:] and found[0].PULocationID == "138"
