"""Tests for the employee register. All employees and companies are fictional."""

import datetime

import pytest

from stopclock.plans.staff import StaffRegister
from tests.builders import collect_tuples

HEADER = "Serial Number,Company Name,Employee Markme,Description,Leave"


def test_load_upserts_by_serial_number(spark, tmp_path):
    register = StaffRegister(spark, str(tmp_path / "register"))

    def load(day, *records):
        path = tmp_path / f"upload-{day}.csv"
        path.write_text("\r\n".join([HEADER, *records]))
        register.load(str(path), datetime.date(2025, 10, day))
        return collect_tuples(register.employees.read())

    load(20, '1,"Cars, ""Nord""",A,depot,1', "2,,B,depot,2", "3,Trams,C,depot,3")
    second_upload = ['1,Renamed,"",,', "2,Named,B2,relief,5", "2,Named,B2,relief,5"]
    second_upload += ["3,Trams,x,,", "3,Trams,X,,", ",,,,", "4,New,,,"]
    expected = [
        (1, 'Cars, "Nord"', "", None, None),
        (2, None, "B2", "relief", 5),
        (3, "Trams", "C", "depot", 3),
        (4, "New", None, None, None),
    ]
    assert load(21, *second_upload) == expected
    assert load(21, *second_upload) == expected
    assert collect_tuples(register.quarantine.read(), "serial_number", "violation") == [
        (None, "null_key"),
        (3, "repeated_key"),
        (3, "repeated_key"),
    ]

    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load(22, "5,Fine,,,1", "not a number,Broken,,,1")
    assert collect_tuples(register.employees.read()) == expected
