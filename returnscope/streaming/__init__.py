"""Structured Streaming jobs.

Each job reads its input tables as file streams, and stores its checkpoint and output tables in
``output_dir``. By default it processes all available data, stops, and returns its table; the next
call with the same ``output_dir`` resumes from the checkpoint. If ``every`` is set to a trigger
interval, such as ``"1 minute"``, it keeps running.

No job uses a watermark, because late and duplicate rows must be handled correctly however late
they arrive. State therefore grows with the number of distinct IDs seen, and is stored in RocksDB.
"""
