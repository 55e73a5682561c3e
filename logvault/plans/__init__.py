"""Jobs of the lake: the daily log job, reprocessing, archiving and audit, plus
ready-made entry points that run each job or report over a folder of tables."""
