SELECT * FROM vw_state_performance
