"""Jobs over a folder of the engine's tables: batch queries, tuning and the offline job."""
