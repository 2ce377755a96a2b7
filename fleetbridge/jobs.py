"""Catalog of the batch jobs by name, and a command-line runner.

    python -m fleetbridge.jobs <job> <tables folder> [--out <folder>] [--show N]

Every job takes a SparkSession and the folder holding the exchange tables
(``<name>.parquet`` each) and returns a DataFrame. ``--out`` writes the
result as Parquet, ``--show`` prints rows.
"""

from __future__ import annotations

import argparse
import sys

from fleetbridge.plans import (
    acks,
    audit,
    dispatch,
    exchange,
    exports,
    files,
    fleet_pass,
    ingest,
    models,
    production,
    replies,
)

JOBS = {
    # Ingest of device uploads
    "decode_fixed_width_lines": ingest.decode_fixed_width_lines,
    "decode_csv_actual_lines": ingest.decode_csv_actual_lines,
    "collect_fixed_width_actuals": ingest.collect_fixed_width_actuals,
    "collect_csv_actuals": ingest.collect_csv_actuals,
    "build_actuals_history": ingest.build_actuals_history,
    "recollected_line_report": ingest.recollected_line_report,
    "upload_overlaps": ingest.upload_overlaps,
    "expiry_date_violations": ingest.expiry_date_violations,
    "amount_consistency_check": ingest.amount_consistency_check,
    # Production reports
    "daily_store_production": production.daily_store_production,
    "product_daily_output": production.product_daily_output,
    "hourly_label_throughput": production.hourly_label_throughput,
    "shift_production_summary": production.shift_production_summary,
    "instruction_fulfilment": production.instruction_fulfilment,
    "trace_instructions": production.trace_instructions,
    "restate_daily_production": production.restate_daily_production,
    "master_price_mismatch": production.master_price_mismatch,
    "label_gap_detection": production.label_gap_detection,
    "batch_intervals": production.batch_intervals,
    "batch_production_summary": production.batch_production_summary,
    "heavy_hitter_products": production.heavy_hitter_products,
    "approx_distinct_products_per_device": production.approx_distinct_products_per_device,
    "machine_weight_bias": production.machine_weight_bias,
    "peak_busy_devices": production.peak_busy_devices,
    "fleet_daily_kpis": production.fleet_daily_kpis,
    # Command queue
    "rank_command_backlog": dispatch.rank_command_backlog,
    "route_command_files": dispatch.route_command_files,
    "plan_dispatch_backlog": dispatch.plan_dispatch_backlog,
    "dispatch_exceptions": dispatch.dispatch_exceptions,
    "coalesce_pending_commands": dispatch.coalesce_pending_commands,
    "inject_manual_command": dispatch.inject_manual_command,
    "resolve_device_addresses": dispatch.resolve_device_addresses,
    "current_device_batch": dispatch.current_device_batch,
    "device_command_lookup": dispatch.device_command_lookup,
    "control_request_files": dispatch.control_request_files,
    "purge_device_actuals": dispatch.purge_device_actuals,
    "command_turnaround": dispatch.command_turnaround,
    "command_failure_rates": dispatch.command_failure_rates,
    "stuck_pending_commands": dispatch.stuck_pending_commands,
    "registry_conflicts": dispatch.registry_conflicts,
    "unregistered_device_activity": dispatch.unregistered_device_activity,
    "device_last_contact": dispatch.device_last_contact,
    "device_health_scorecard": dispatch.device_health_scorecard,
    # Acknowledgements
    "parse_ack_lines": acks.parse_ack_lines,
    "ack_file_verdicts": acks.ack_file_verdicts,
    "top_fatal_ack_codes": acks.top_fatal_ack_codes,
    "settle_acknowledged_sends": acks.settle_acknowledged_sends,
    "command_file_outcomes": acks.command_file_outcomes,
    # Replies
    "match_reply_events": replies.match_reply_events,
    "reply_wait_percentiles": replies.reply_wait_percentiles,
    "approx_wait_quantiles": replies.approx_wait_quantiles,
    "device_turning_points": replies.device_turning_points,
    # Logs, archive, retention
    "load_audit_logs": audit.load_audit_logs,
    "exchange_stats_by_device": audit.exchange_stats_by_device,
    "audit_step_error_summary": audit.audit_step_error_summary,
    "log_message_templates": audit.log_message_templates,
    "expire_retained_files": audit.expire_retained_files,
    "archive_exchanged_files": audit.archive_exchanged_files,
    "archive_without_repeats": audit.archive_without_repeats,
    # Exports and the delivery ledger
    "render_terminated_files": exports.render_terminated_files,
    "render_bom_files": exports.render_bom_files,
    "instruction_delete_rows": exports.instruction_delete_rows,
    "send_sorting_instructions": exports.send_sorting_instructions,
    "send_product_master": exports.send_product_master,
    "send_store_master": exports.send_store_master,
    "clear_device_data": exports.clear_device_data,
    "master_export_readiness": exports.master_export_readiness,
    "undelivered_export_backlog": exports.undelivered_export_backlog,
    "latest_delivery_state": exports.latest_delivery_state,
    "rebuild_device_masters": exports.rebuild_device_masters,
    "route_delivery_plan": exports.route_delivery_plan,
    # Exchange steps over the fleet
    "export_master_files": files.export_master_files,
    "device_file_manifest": files.device_file_manifest,
    "export_delete_files": files.export_delete_files,
    "export_reference_files": files.export_reference_files,
    "export_instruction_files": files.export_instruction_files,
    "settle_replied_commands": files.settle_replied_commands,
    "delivery_ledger_append": files.delivery_ledger_append,
    "stale_device_masters": files.stale_device_masters,
    "collection_requests": exchange.collection_requests,
    "relay_staging_tiers": exchange.relay_staging_tiers,
    "send_reference_masters": exchange.send_reference_masters,
    "exchange_pass_totals": fleet_pass.exchange_pass_totals,
    "run_fleet_exchange_pass": exchange.run_fleet_exchange_pass,
    # Models
    "predict_command_failure": models.predict_command_failure,
    "forecast_store_demand": models.forecast_store_demand,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    from fleetbridge.session import build_session

    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.tables)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
