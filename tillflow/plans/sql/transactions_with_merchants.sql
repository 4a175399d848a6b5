SELECT * FROM {join_merchants}
