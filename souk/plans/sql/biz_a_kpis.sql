SELECT * FROM vw_executive_kpis
