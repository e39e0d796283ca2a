"""Dump loading against an independent plain-Python parser."""

import pytest

from storelens import jobs
from storelens.sources.tables import read_source
from tests.dump_reference import expected
from tests.oracle import data_dir

# Made-up export lines for the test, including broken and unusual ones.
ODD_LINES = [
    "-- a comment mentioning INSERT INTO orders",
    "",
    "CREATE TABLE customers(",
    "INSERT INTO categories(Category_ID,Category_Name,Description) VALUES (1,'Tools',NULL);",
    "insert into categories VALUES (2,'Gar''den','it''s, (big); ok');",
    "INSERT INTO categories(Category_ID,Category_Name,Description) VALUES (3,'Kitchen','x'),(3,'Kitchen','x');",
    "  INSERT INTO products(Product_ID,Product_Name,Category_ID,Price,Stock) values (10,'Pen',1,12.5,7);\r",
    "INSERT INTO products(Product_ID,Product_Name,Category_ID,Price,Stock) VALUES (11,'Mug',1,3,-2);",
    "INSERT INTO customers VALUES (5,'  ANNA ','a@x','Oslo','2023-02-01');",
    "INSERT INTO customers(Customer_ID,Customer_Name,Email,City,Join_Date) VALUES (6,'Bo','b@x',NULL,'2023-02-02');",
    "INSERT INTO orders(Order_ID,Customer_ID,Product_ID,Quantity,Order_Date,Status) VALUES (7,5,10,3,'2024-01-01','shipped ');",
    "INSERT INTO orders(Order_ID,Customer_ID,Product_ID,Quantity,Order_Date,Status) VALUES (7,5,10,3,'2024-01-01','shipped ');",
    "INSERT INTO orders(Order_ID,Customer_ID,Product_ID,Quantity,Order_Date,Status) VALUES (8,5,10,3,'2024-01-01'",
    "INSERT INTO orders(Order_ID,Customer_ID) VALUES (9,5,10);",
    "INSERT INTO orders(Order_ID,Order_ID) VALUES (9,5);",
    "INSERT INTO refunds VALUES (1,2);",
    "INSERT INTO orders(Orde",
    "INSERT INTO categories VALUES (4,'Toys',NULL) ;",
    "INSERT INTO categories VALUES (5,Toys,NULL);",
]


def test_load_publishes_tables_quarantine_and_violations(spark):
    location = data_dir("sf0.01")
    lines = read_source(spark, location, "dump_lines")
    tables, rejected = expected([(r.line_id, r.line) for r in lines.select("line_id", "line").collect()])
    counts = {r.table_name: r.row_count for r in jobs.load_from_dump(spark, location).collect()}
    assert counts == {name: len(rows) for name, rows in tables.items()}
    assert {r.line_id for r in spark.table("shop_export.dump_rejected_lines").collect()} == rejected != set()
    assert sorted(map(tuple, spark.table("shop_export.products").collect()), key=str) == sorted(tables["products"], key=str)
    found = {(r.table_name, r.column_name, r.rule): r.violations for r in spark.table("shop_export.dump_constraint_violations").collect()}
    assert found[("customers", "city", "not_null")] == sum(row[3] is None for row in tables["customers"])
