SELECT *, make_timestamp(epoch_us(time))::DATE AS event_date FROM timed_events
