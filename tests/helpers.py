from rillet.schemas import RAW_LINE_SCHEMA, READING_COLUMNS


def line(**values):
    """A complete, clean raw reading line; keyword arguments override single fields."""
    base = {
        "Account_ID": "A1",
        "Register_Number": "1",
        "Meter_ID": "1000000001",
        "Location_Name": "Bldg 1",
        "Endpoint_SN": "800000001",
        "Flow": "1.5",
        "Flow_Unit": "Gallons",
        "Flow_Time": "2024-01-02 10:15",
        "Encoder_Read": "100",
        "Meter_SN": "SN1",
        "Register_Resolution": "0.1",
        "Endpoint_Status": "active",
        "Battery_Level": "good",
        "Signal_Strength": "good",
        "Current_Leak_Start_Date": "",
        "Current_Leak_Rate": "",
        "export_id": 1,
        "line_no": 2,
    }
    base.update(values)
    return tuple(base[f.name] for f in RAW_LINE_SCHEMA.fields)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, RAW_LINE_SCHEMA)


def exports_df(spark, rows):
    """rows: (export_id, requested_at, window_kind, start, end, final_state)."""
    import datetime as dt

    from rillet.schemas import REPORT_EXPORTS_SCHEMA

    out = []
    for export_id, requested_at, kind, start, end, state in rows:
        out.append((
            export_id, "portal-a", kind, dt.date.fromisoformat(start), dt.date.fromisoformat(end),
            "quarter_hourly", "Gallons", ",".join(READING_COLUMNS), requested_at, f"report_{start}.csv", state,
        ))
    return spark.createDataFrame(out, REPORT_EXPORTS_SCHEMA)
