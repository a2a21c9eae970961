"""Schemas for the input and warehouse tables. GTFS IDs and clock times are always strings."""

_FEED_ENVELOPE = """
    record_id bigint, run_ts timestamp, received_at timestamp, agency_id string,
    header_timestamp bigint, entity_id string"""

_TRIP = "struct<trip_id: string, route_id: string>"

VEHICLE = f"""struct<
    trip: {_TRIP},
    position: struct<latitude: double, longitude: double>,
    timestamp: bigint,
    stop_id: string,
    vehicle: struct<id: string>>"""

TRIP_UPDATE = f"""struct<
    trip: {_TRIP},
    stop_time_update: array<struct<
        stop_sequence: int,
        stop_id: string,
        arrival: struct<time: bigint>,
        departure: struct<time: bigint>>>>"""

INPUTS = {
    "routes": """
        route_id string, agency_id string, route_short_name string, route_long_name string,
        route_type int, route_color string, route_text_color string""",
    "stops": """
        stop_id string, stop_code string, stop_name string, stop_lat double, stop_lon double,
        zone_id string, location_type int, parent_station string, wheelchair_boarding int""",
    "trips": """
        trip_id string, route_id string, service_id string, trip_headsign string,
        trip_short_name string, direction_id int, shape_id string, wheelchair_accessible int,
        bikes_allowed int""",
    "stop_times": """
        trip_id string, arrival_time string, departure_time string, stop_id string,
        stop_sequence int, pickup_type int, drop_off_type int""",
    "calendar": """
        service_id string, monday int, tuesday int, wednesday int, thursday int, friday int,
        saturday int, sunday int, start_date date, end_date date""",
    "calendar_dates": "service_id string, exception_date date, exception_type int",
    "shapes": """
        shape_id string, shape_pt_lat double, shape_pt_lon double, shape_pt_sequence int,
        shape_dist_traveled double""",
    "schedule_files": """
        file_id bigint, dataset_id bigint, download_date date, file_name string, csv_text string""",
    "vehicle_feed": f"{_FEED_ENVELOPE}, vehicle {VEHICLE}",
    "update_feed": f"{_FEED_ENVELOPE}, trip_update {TRIP_UPDATE}",
    "feed_archive": """
        message_id bigint, fetched_at timestamp, agency_id string, feed string, payload binary""",
    "employee_uploads": """
        serial_number bigint, upload_date date, company_name string, employee_markme string,
        description string, leave_days int""",
    "events": "event_id bigint, props string",
}

FEED_LOG = (
    f"feed string, {_FEED_ENVELOPE}, vehicle {VEHICLE}, trip_update {TRIP_UPDATE}"
)

DIM_ROUTE = "id string, type int, short_name string, long_name string, color string"

DIM_STOP = """
    id string, parent_station string, name string, lat double, lon double, location_type int"""

DIM_TRIP = "id string, headsign string, short_name string, direction_id int"

CALLS = "trip_id string, stop_sequence int, stop_id string, arrival_seconds int, departure_seconds int"

DIM_TIME = """
    event_ts timestamp, date date, year int, month int, day_of_month int, week int,
    day_of_week int, time string, hour int, minute int"""

FACT = """
    position_id bigint, vehicle_id string, xtr_ts timestamp, vehicle_ts timestamp,
    route_id string, trip_id string, current_stop_id string, stop_id string,
    current_stop_sequence int, stop_sequence int, service_date date,
    scheduled_arrival_time timestamp, scheduled_departure_time timestamp,
    real_arrival_time timestamp, real_departure_time timestamp,
    arrival_time_offset bigint, departure_time_offset bigint,
    arrival_on_time_status int, departure_on_time_status int, latitude double, longitude double"""

STOP_HISTORY = """
    dataset_id bigint, stop_id string, valid_from date, valid_to date, stop_name string,
    stop_lat double, stop_lon double, location_type int, parent_station string"""

RUN_LOG = """
    run_ts timestamp, service_date date, nb_positions bigint, nb_updates bigint,
    nb_candidates bigint, nb_rejected bigint, nb_ignored bigint, nb_stored bigint,
    nb_with_updates bigint, nb_without_updates bigint, nb_lost bigint,
    outcome string, nb_received bigint, received_until timestamp, edition_date date"""

REFUSED_RUNS = (
    "run_ts timestamp, fault string, nb_faults bigint, at_fault array<string>"
)

DELAY_TOTALS = """
    xtr_ts timestamp, route_id string, is_fresh boolean, nb_arrival_time_offset bigint,
    nb_departure_time_offset bigint, sum_arrival_time_offset bigint, sum_departure_time_offset bigint"""

HUB_ARRIVALS = """
    xtr_ts timestamp, vehicle_id string, trip_id string, current_stop_sequence int, stop_sequence int,
    stop_id string, route_id string, scheduled_arrival_time timestamp, arrival_time_offset bigint"""

DOWNLOAD_LOG = """
    dataset_id bigint, download_date date, file_name string, action string, nb_read bigint,
    nb_stored bigint, file_id bigint, last_digest string"""

REJECTED_CANDIDATES = """
    record_id bigint, run_ts timestamp, vehicle_id string, xtr_ts timestamp, vehicle_ts timestamp,
    longitude double, latitude double, trip_id string, route_id string, current_stop_id string,
    current_stop_sequence int, stop_id string, stop_sequence int, service_date date,
    scheduled_arrival_time timestamp, scheduled_departure_time timestamp, reasons array<string>"""

MALFORMED_RECORDS = """
    file_id bigint, dataset_id bigint, download_date date, file_name string, line_number bigint,
    fault string, line string"""

EMPLOYEES = """
    serial_number bigint, company_name string, employee_markme string, description string,
    leave_days int"""
