-- The current result of each side that has a named agent.
SELECT *, make_timestamp(epoch_us(ended_at))::DATE AS play_date, score > opponent_score AS won
FROM ingest_result_documents JOIN side_agents USING (match_id, side)
