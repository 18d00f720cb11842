"""For-hire files of several kinds in one folder."""

import gzip

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tripflow.plans.for_hire_loads import for_hire_trips, load_for_hire_files


def test_csv_and_parquet_files_load_together(spark, tmp_path):
    raw = tmp_path / "raw"
    raw.mkdir()
    header = "dispatching_base_num,pickup_datetime,dropoff_datetime,PUlocationID,DOlocationID,SR_Flag,Affiliated_base_number\n"
    with gzip.open(raw / "fhv_tripdata_2023-01.csv.gz", "wt") as f:
        f.write(header + "b0001 ,2023-01-01 10:00:00,,,7,1,\n" * 2)
    (raw / "fhv_tripdata_2023-02.csv").write_text(header + "B2,2023-02-01 10:00:00,2023-02-01 10:05:00,3,4,,B9\n")
    at = pd.Timestamp("2023-01-05 08:00:00")
    row = {"hvfhs_license_num": "HV0101", "dispatching_base_num": "B3", "pickup_datetime": at, "dropoff_datetime": at, "PULocationID": 5,
           "DOLocationID": 6, "SR_Flag": "Y"}
    kinds = pa.schema([(c, pa.int32() if c.endswith("ID") else pa.timestamp("us") if c.endswith("datetime") else pa.string()) for c in row])
    pq.write_table(pa.Table.from_pylist([row], kinds), raw / "fhvhv_tripdata_2023-01.parquet")
    for other in ("fhv_tripdata_2023-03.txt", "green_tripdata_2023-01.csv"):
        (raw / other).write_text("x\n1\n")

    left_out = load_for_hire_files(spark, str(raw), f"{tmp_path}/trips")
    assert [p.rsplit("/", 1)[1] for p in left_out] == ["fhv_tripdata_2023-03.txt", "green_tripdata_2023-01.csv"]
    found = for_hire_trips(spark, f"{tmp_path}/trips").drop("pickup_datetime", "dropoff_datetime").collect()
    plain = ("fhv", None, "b0001 ", None, 7, True, None, "fhv_tripdata_2023-01.csv.gz")
    assert sorted((tuple(r) for r in found), key=str) == sorted([
        plain, plain, ("fhv", None, "B2", 3, 4, False, "B9", "fhv_tripdata_2023-02.csv"),
        ("fhvhv", "HV0101", "B3", 5, 6, True, None, "fhvhv_tripdata_2023-01.parquet")], key=str)


def test_a_folder_without_trips_is_an_error(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("x")
    with pytest.raises(ValueError, match="no for-hire trip files"):
        load_for_hire_files(spark, str(tmp_path), f"{tmp_path}/trips")
