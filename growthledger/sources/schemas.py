"""Schema definitions for all input tables."""

TABLES: dict[str, dict[str, str]] = {
    "games_payments": {
        "user_id": "bigint",
        "game_name": "string",
        "payment_date": "date",
        "revenue_amount_usd": "decimal(18,2)",
        "loaded_at": "timestamp_ntz",
    },
    "games_paid_users": {
        "user_id": "bigint",
        "language": "string",
        "has_older_device_model": "boolean",
        "age": "int",
    },
    "facebook_campaign": {"campaign_id": "bigint", "campaign_name": "string"},
    "facebook_adset": {
        "adset_id": "bigint",
        "adset_name": "string",
        "campaign_id": "bigint",
    },
    "facebook_ads_basic_daily": {
        "ad_date": "date",
        "campaign_id": "bigint",
        "adset_id": "bigint",
        "spend": "bigint",
        "impressions": "bigint",
        "reach": "bigint",
        "clicks": "bigint",
        "leads": "bigint",
        "value": "bigint",
        "url_parameters": "string",
        "loaded_at": "timestamp_ntz",
    },
    "google_ads_basic_daily": {
        "ad_date": "date",
        "campaign_name": "string",
        "adset_name": "string",
        "spend": "bigint",
        "impressions": "bigint",
        "reach": "bigint",
        "clicks": "bigint",
        "conversions": "bigint",
        "value": "bigint",
        "url_parameters": "string",
        "loaded_at": "timestamp_ntz",
    },
    "facebook_ads_data": {
        "ad_date": "string",
        "campaign_name": "string",
        "total_spend": "bigint",
        "total_impressions": "bigint",
        "total_clicks": "bigint",
        "total_value": "bigint",
        "romi": "double",
    },
    "funnel_events": {
        "user_id": "bigint",
        "visit_date": "date",
        "ts": "timestamp_ntz",
        "step": "string",
        "url_parameters": "string",
    },
    "ab_test_data": {
        "user_id": "bigint",
        "timestamp": "timestamp_ntz",
        "test_group": "string",
        "conversion": "int",
        "experiment_id": "bigint",
        "segment": "string",
    },
    "survey_results_public": {
        "response_id": "bigint",
        "work_exp": "double",
        "remote_work": "string",
        "language_have_worked_with": "string",
        "learn_code_online": "string",
        "country": "string",
        "converted_comp_yearly": "double",
        "ed_level": "string",
    },
    "survey_results_schema": {
        "qname": "string",
        "question": "string",
        "answer_kind": "string",
        "is_required": "boolean",
    },
    "export_records": {
        "record_id": "bigint",
        "dataset": "string",
        "file_name": "string",
        "record_no": "bigint",
        "raw_text": "string",
    },
}


def schema_ddl(table: str) -> str:
    """Return the table's declared schema as a DDL string for Spark readers."""
    return ", ".join(
        f"`{column}` {data_type}" for column, data_type in TABLES[table].items()
    )
