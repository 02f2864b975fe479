SELECT instance_id, captured_at, cpu_count, total_physical_memory_kb // 1024 AS total_memory_mb,
       total_physical_memory_kb // 1048576 AS total_memory_gb,
       available_physical_memory_kb // 1024 AS available_memory_mb,
       high_memory_signal, low_memory_signal, memory_state
FROM server_captures
QUALIFY row_number() OVER (PARTITION BY instance_id ORDER BY captured_at DESC, capture_id DESC) = 1
