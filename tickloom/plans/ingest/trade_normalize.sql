SELECT event_time, symbol, trade_id, price, quantity, trade_time, is_buyer_maker
FROM {{parsed_frames}}
WHERE outcome = 'accepted'
