-- Who played each side of a match, where that is known.
SELECT match_id, side, if(side = '1P', agent_1p, agent_2p) AS agent, if(side = '1P', agent_2p, agent_1p) AS opponent,
    coalesce(difficulty, 'NORMAL') AS difficulty
FROM (SELECT *, unnest(['1P', '2P']) AS side FROM match_settings)
WHERE agent IS NOT NULL
