SELECT volume_id, array_name, volume_name, space_info.data_reduction, space_info.total_physical,
       row_number() OVER (PARTITION BY array_name ORDER BY space_info.data_reduction, volume_id)::INT
           AS array_rank
FROM storage_volumes WHERE contains(lower(volume_name), 'data') AND space_info.data_reduction <= 4
