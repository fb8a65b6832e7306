import datetime

from heatgrid.sources import column_types


def test_types_come_from_all_values(spark, tmp_path):
    # Made-up upload lines with one deviating value here and there.
    lines = {
        "a.csv": ["id,size,day,Site,note,mixed,id, pad", "1,1.5,2022-01-31,7,,5,x,1", "-2,.5e3,31/12/2021,S,NA,12d,y, 2"],
        "b.csv": ["size,id,site,line_no,day", "+3,9223372036854775807,1,4,2022-01-01", "4,7", ""],
        "c.csv": ["big,bad_day,void,", "9223372036854775808,2022-02-30,,"],
    }
    rows = [(f, i + 1, line) for f, text in lines.items() for i, line in enumerate(text)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string").repartition(3)
    found = {r.column_name: tuple(r)[1:] for r in column_types.infer_point_types(df, f"{tmp_path}/t").collect()}
    assert found == {
        "id": (2, 4, 0, "bigint"), "size": (2, 4, 0, "double"), "day": (2, 3, 1, "date"), "Site": (1, 2, 0, "string"),
        "site": (1, 1, 1, "bigint"), "note": (1, 0, 2, "string"), "mixed": (1, 2, 0, "string"), " pad": (1, 2, 0, "string"),
        "line_no": (1, 1, 1, "bigint"), "big": (1, 1, 0, "double"), "bad_day": (1, 1, 0, "string"),
        "void": (1, 0, 1, "string"), "": (1, 0, 1, "string")}
    table = spark.read.parquet(f"{tmp_path}/t")
    assert dict(table.dtypes)["site_2"] == "bigint" and dict(table.dtypes)["line_no_2"] == "bigint"
    row = table.where("file_name = 'a.csv' and line_no = 3").first()
    assert (row["id"], row["size"], row["day"], row["mixed"]) == (-2, 500.0, datetime.date(2021, 12, 31), "12d")
