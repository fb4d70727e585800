SELECT methodology_disclaimer:
    'A statistical outlier stands apart from its peers, which is not in itself evidence of fraud or improper billing.'
