SELECT point_id, write_id,
       ((row_number() OVER (PARTITION BY write_id ORDER BY point_id) + 99) // 100)::INT AS batch_no,
       * EXCLUDE (point_id, write_id), make_timestamp(epoch_us(time))::DATE AS event_date
FROM point_records
