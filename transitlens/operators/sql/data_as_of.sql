SELECT CAST(timezone('Australia/Adelaide', max(data_as_of)) AS TIMESTAMP) AS data_as_of_local FROM delay_propagation
