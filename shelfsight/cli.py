"""Run a job by name: ``python -m shelfsight.cli <job> <tables_dir> [--show N] [--horizon N]``.

The job reads the warehouse tables in ``tables_dir`` and prints its first rows;
jobs that persist tables write them below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from shelfsight.jobs import backtest, exchange, ledger, model, monitoring, orders, panel, requests, split
from shelfsight.session import build_session

JOBS = {
    # calendar and series features
    "day_of_week": panel.day_of_week, "month_feature": panel.month_feature,
    "iso_week": panel.iso_week, "lag_features": panel.lag_features,
    "rolling_mean": panel.rolling_mean, "rolling_std": panel.rolling_std,
    "days_of_cover": panel.days_of_cover, "next_period": panel.next_period,
    "store_item_mean": panel.store_item_mean, "store_mean_item": panel.store_mean_item,
    "lowest_cover_latest": panel.lowest_cover_latest,
    "approx_cover_quantiles": panel.approx_cover_quantiles,
    "approx_series_count": panel.approx_series_count,
    # labels
    "rolling_min_stock": panel.rolling_min_stock, "stockout_label": panel.stockout_label,
    "stockout_label_forward": panel.stockout_label_forward, "drop_unlabeled": panel.drop_unlabeled,
    "label_mode_disagreement": panel.label_mode_disagreement,
    "label_rate_by_horizon": panel.label_rate_by_horizon,
    "leaky_positive_share": panel.leaky_positive_share,
    "stockout_rate_by_store_month": panel.stockout_rate_by_store_month,
    "stockout_episodes": panel.stockout_episodes,
    # panel hygiene and the feature table
    "prepare_dataset": panel.prepare_dataset, "sort_by_date": panel.sort_by_date,
    "sort_by_series": panel.sort_by_series, "fill_sentinel": panel.fill_sentinel,
    "stock_flow_breaks": panel.stock_flow_breaks,
    "panel_quality_report": panel.panel_quality_report,
    "duplicate_panel_rows": panel.duplicate_panel_rows,
    "build_feature_table": panel.build_feature_table, "feature_matrix": panel.feature_matrix,
    # time split
    "date_cutoff": split.date_cutoff, "approx_date_cutoff": split.approx_date_cutoff,
    "time_split": split.time_split, "split_counts": split.split_counts,
    # stock ledger of the demand feed
    "rebuild_stock_ledger": ledger.rebuild_stock_ledger,
    "lost_demand_by_store_month": ledger.lost_demand_by_store_month,
    "fill_rate_by_item": ledger.fill_rate_by_item,
    "approx_lost_share_by_item": ledger.approx_lost_share_by_item,
    "reorder_alerts_latest": ledger.reorder_alerts_latest,
    "ledger_balance_check": ledger.ledger_balance_check,
    "top_lost_demand_series": ledger.top_lost_demand_series, "holiday_flag": ledger.holiday_flag,
    "demand_feed_cover": ledger.demand_feed_cover,
    "replay_reorder_rule": ledger.replay_reorder_rule,
    "lost_revenue_by_store_month": ledger.lost_revenue_by_store_month,
    # back-test metrics
    "threshold_decision": backtest.threshold_decision, "roc_auc": backtest.roc_auc,
    "approx_roc_auc": backtest.approx_roc_auc, "average_precision": backtest.average_precision,
    "precision_recall_f1": backtest.precision_recall_f1,
    "confusion_matrix": backtest.confusion_matrix,
    "holdout_metrics_report": backtest.holdout_metrics_report,
    "metrics_by_store": backtest.metrics_by_store,
    "choose_decision_threshold": backtest.choose_decision_threshold,
    # scoring requests
    "parse_requests": requests.parse_requests, "align_features": requests.align_features,
    "request_validation_report": requests.request_validation_report,
    "request_feature_coverage": requests.request_feature_coverage,
    # the model
    "train_stockout_model": model.train_stockout_model, "train_gbt": model.train_gbt,
    "forward_label_model": model.forward_label_model,
    "early_stopping": model.early_stopping, "training_curve": model.training_curve,
    "evaluate_saved_model": model.evaluate_saved_model, "predict_proba": model.predict_proba,
    "score_latest_panel": model.score_latest_panel, "model_roundtrip": model.model_roundtrip,
    "score_requests_batch": model.score_requests_batch,
    "score_requests_stream": model.score_requests_stream,
    "explain_latest_scores": model.explain_latest_scores,
    "score_completed_requests": model.score_completed_requests,
    "replenishment_orders": orders.replenishment_orders,
    # watching the model
    "walk_forward_backtest": monitoring.walk_forward_backtest,
    "feature_drift_by_month": monitoring.feature_drift_by_month,
    "served_score_quality": monitoring.served_score_quality,
    "request_feature_skew": monitoring.request_feature_skew,
    "retrain_with_gate": model.retrain_with_gate,
    # CSV exchange
    "panel_csv_export": exchange.panel_csv_export,
}


TRAINING_JOBS = ("train_stockout_model", "forward_label_model")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    parser.add_argument("--horizon", type=int, help="label horizon in rows, for jobs that train a model")
    args = parser.parse_args(argv)
    settings = {} if args.horizon is None else {"horizon": args.horizon}
    if settings and args.job not in TRAINING_JOBS:
        parser.error(f"--horizon goes with {', '.join(TRAINING_JOBS)}")
    spark = build_session(args.master)
    JOBS[args.job](spark, args.tables_dir, **settings).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
