"""Index of the jobs that state their result as SQL: name -> (job, SQL, key columns, tolerance).

The SQL runs over the same tables registered as views under their names; it documents what a
job returns and is used to check it.
"""

from quarry.plans import comments, detections, log_timing, transitions, reading, sensors, skeletons, server_logs as logs

SQL_CHECKS = {
    "log_text_cleaning": (logs.log_text_cleaning, logs.LOG_TEXT_CLEANING_SQL, ["log_id"], 0),
    "failure_crosstab": (logs.failure_crosstab, logs.FAILURE_CROSSTAB_SQL, ["title"], 0),
    "server_failure_encoding": (logs.server_failure_encoding, logs.SERVER_FAILURE_ENCODING_SQL, ["log_id"], 1e-9),
    "failure_streaks": (logs.failure_streaks, logs.FAILURE_STREAKS_SQL, ["server_id", "start_pos"], 0),
    "log_time_density": (logs.log_time_density, logs.LOG_TIME_DENSITY_SQL, ["log_id"], 0),
    "top_anomalies_per_server": (logs.top_anomalies_per_server, logs.TOP_ANOMALIES_PER_SERVER_SQL, ["server_id", "rank"], 0),
    "server_alert_titles": (logs.server_alert_titles, logs.SERVER_ALERT_TITLES_SQL, ["server_id"], 0),
    "failure_auc": (logs.failure_auc, logs.FAILURE_AUC_SQL, ["threshold"], 1e-9),
    "anomaly_histogram": (logs.anomaly_histogram, logs.ANOMALY_HISTOGRAM_SQL, ["failure", "bin"], 1e-9),
    "log_datetime_features": (logs.log_datetime_features, logs.LOG_DATETIME_FEATURES_SQL, ["log_id"], 1e-9),
    "sensor_quantile_bands": (sensors.sensor_quantile_bands, sensors.SENSOR_QUANTILE_BANDS_SQL, ["reading_id"], 0),
    "sensor_feature_selection": (sensors.sensor_feature_selection, sensors.SENSOR_FEATURE_SELECTION_SQL, ["rank"], 1e-9),
    "sensor_class_weights": (sensors.sensor_class_weights, sensors.SENSOR_CLASS_WEIGHTS_SQL, ["label"], 1e-9),
    "sensor_class_profile": (sensors.sensor_class_profile, sensors.SENSOR_CLASS_PROFILE_SQL, ["kind", "label", "column"], 1e-9),
    "sensor_describe": (sensors.sensor_describe, sensors.SENSOR_DESCRIBE_SQL, ["column"], 1e-9),
    "sensor_correlation": (sensors.sensor_correlation, sensors.SENSOR_CORRELATION_SQL, ["col_a", "col_b"], 1e-9),
    "sensor_dbscan": (sensors.sensor_dbscan, sensors.SENSOR_DBSCAN_SQL, ["reading_id"], 0),
    "rolling_dispersion": (sensors.rolling_dispersion, sensors.ROLLING_DISPERSION_SQL, ["reading_id"], 0),
    "comment_label_stats": (comments.comment_label_stats, comments.COMMENT_LABEL_STATS_SQL, ["kind", "label", "k"], 0),
    "comment_split_overlap": (comments.comment_split_overlap, comments.COMMENT_SPLIT_OVERLAP_SQL, ["comment_id"], 1e-9),
    "comment_tfidf": (comments.comment_tfidf, comments.COMMENT_TFIDF_SQL, ["comment_id", "term"], 1e-9),
    "word_vocab": (comments.word_vocab, comments.WORD_VOCAB_SQL, ["token"], 0),
    "pack_token_blocks": (comments.pack_token_blocks, comments.PACK_TOKEN_BLOCKS_SQL, ["block"], 0),
    "frame_velocity": (skeletons.frame_velocity, skeletons.FRAME_VELOCITY_SQL, ["sample_id", "frame_number"], 1e-9),
    "ordered_frame_pairs": (skeletons.ordered_frame_pairs, skeletons.ORDERED_FRAME_PAIRS_SQL, ["sample_id", "frame_a", "frame_b"], 0),
    "word_shape_features": (reading.word_shape_features, reading.WORD_SHAPE_FEATURES_SQL, ["datapoint_id"], 1e-9),
    "reading_zero_inflate": (reading.reading_zero_inflate, reading.READING_ZERO_INFLATE_SQL, ["datapoint_id"], 1e-9),
    "transition_model_estimate": (transitions.transition_model_estimate, transitions.TRANSITION_MODEL_ESTIMATE_SQL,
                                  ["current_state", "action", "next_state"], 1e-9),
    "detection_box_filter": (detections.detection_box_filter, detections.DETECTION_BOX_FILTER_SQL, ["image_id", "box_index"], 1e-9),
    "server_hourly_failure_profile": (logs.server_hourly_failure_profile, logs.SERVER_HOURLY_FAILURE_PROFILE_SQL,
                                      ["server_id", "hour"], 1e-9),
    "reading_sequences": (reading.reading_sequences, reading.READING_SEQUENCES_SQL, ["participant_id", "sentence_id", "reading_no"], 0),
    "comment_language_profile": (comments.comment_language_profile, comments.COMMENT_LANGUAGE_PROFILE_SQL, ["lang", "split"], 1e-9),
    "sensor_device_drift": (sensors.sensor_device_drift, sensors.SENSOR_DEVICE_DRIFT_SQL, ["device_id", "week"], 1e-9),
    "log_title_trend": (logs.log_title_trend, logs.LOG_TITLE_TREND_SQL, ["title", "week"], 1e-9),
    "sensor_label_drift": (sensors.sensor_label_drift, sensors.SENSOR_LABEL_DRIFT_SQL, ["device_id", "week", "label"], 1e-9),
    "log_delivery_delays": (log_timing.log_delivery_delays, log_timing.LOG_DELIVERY_DELAYS_SQL, ["datacenter", "sent_hour"], 1e-9),
    "server_silence_gaps": (log_timing.server_silence_gaps, log_timing.SERVER_SILENCE_GAPS_SQL, ["server_id", "silent_from"], 1e-9),
    "log_history_features": (log_timing.log_history_features, log_timing.LOG_HISTORY_FEATURES_SQL, ["log_id"], 1e-9),
    "word_surprisal": (reading.word_surprisal, reading.WORD_SURPRISAL_SQL, ["datapoint_id"], 1e-9),
    "similar_pose_clips": (skeletons.similar_pose_clips, skeletons.SIMILAR_POSE_CLIPS_SQL, ["sample_id", "rank"], 1e-9),
}
