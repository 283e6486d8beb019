"""Declared schemas of the source tables. The first column of each table is its ID."""

SCHEMAS = {
    "raw_session": """
        row_id bigint, delivery_no int, start_date string, station_name string,
        charging_time_hh_mm_ss string, energy_kwh string, address_1 string, address_2 string,
        city string, state_province string, zip_postal_code string""",
    "station_mapping": """
        source_key string, station_id bigint, source_port_count int, project_pile_count int,
        label string""",
    "load_history": """
        station_id bigint, hour_start timestamp, batch_no string, total_pile_count int,
        session_starts int, energy_kwh double, station_load double""",
    "charging_station": """
        station_id bigint, station_no string, station_name string, address string, district string,
        longitude double, latitude double, price_fen_per_kwh bigint, service_fee_fen_per_kwh bigint,
        status string, created_at timestamp""",
    "charging_pile": """
        pile_id bigint, station_id bigint, pile_no string, pile_type string, power_kw double,
        status string, current_order_id bigint, created_at timestamp""",
    "app_user": """
        user_id bigint, phone string, nickname string, balance_fen bigint, is_member int,
        membership_expires_at timestamp, membership_discount_bps int, status string,
        last_login_at timestamp, created_at timestamp""",
    "charging_order": """
        order_id bigint, order_no string, user_id bigint, station_id bigint, pile_id bigint,
        status string, price_fen_per_kwh bigint, service_fee_fen_per_kwh bigint, start_at timestamp,
        end_at timestamp, charge_minutes int, energy_kwh double, amount_fen bigint, coupon_id bigint,
        discount_rate int, paid_at timestamp, cancelled_at timestamp, cancel_reason string,
        created_at timestamp""",
    "coupon": """
        coupon_id bigint, user_id bigint, discount_rate int, status string, order_id bigint,
        issued_by bigint, issued_at timestamp, used_at timestamp""",
    "wallet_record": """
        record_id bigint, record_no string, user_id bigint, kind string, amount_fen bigint,
        status string, product_no string, duration_days int, created_at timestamp""",
    "prediction": """
        prediction_id bigint, batch_id string, station_id bigint, prediction_time timestamp,
        horizon string, predicted_load double, predicted_available_count int, peak_level string,
        model_name string, mae double, rmse double, generated_at timestamp, created_at timestamp""",
    "api_message": """
        message_id bigint, request_id string, message_type string, received_at timestamp,
        user_id bigint, admin_id bigint, station_id bigint, pile_id bigint, order_id bigint,
        coupon_id bigint, payload string,
        route struct<distance: double, duration: double, polyline: array<double>>""",
    "device_frame": """
        frame_id bigint, pile_id bigint, connection_id bigint, logged_at timestamp, line string""",
    "pile_status_history": """
        log_id bigint, pile_id bigint, action string, before_status string, after_status string,
        admin_id bigint, message string, created_at timestamp""",
}
