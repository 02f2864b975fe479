SELECT row_number() OVER (ORDER BY space_info.total_physical DESC, volume_id)::INT AS size_rank,
       volume_id, array_name, volume_name, space_info.total_physical, space_info.data_reduction
FROM storage_volumes WHERE space_info.total_physical IS NOT NULL QUALIFY size_rank <= 10
